"""A plain-Python, line-at-a-time brute-force parse of the CSV exports,
used to check the Spark parser on small inputs."""

from __future__ import annotations

import datetime as dt
import re

ORDER_COLUMNS = ["customer_id", "order_date", "order_hour", "is_failed", "voucher_amount",
                 "delivery_fee", "amount_paid", "restaurant_id", "city_id", "payment_id", "platform_id"]
INTS = {"order_hour", "is_failed"}
LONGS = {"restaurant_id", "city_id", "payment_id", "platform_id"}
MONEY = {"voucher_amount", "delivery_fee", "amount_paid"}


def split_strict(line: str) -> list[str] | None:
    """RFC 4180 fields of one line; None when the quoting is broken."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                k = line.find('"', j)
                if k < 0:
                    return None
                buf.append(line[j:k])
                if k + 1 < n and line[k + 1] == '"':
                    buf.append('"')
                    j = k + 2
                    continue
                i = k + 1
                break
            fields.append("".join(buf))
            if i == n:
                return fields
            if line[i] != ",":
                return None
            i += 1
        else:
            k = line.find(",", i)
            part = line[i:] if k < 0 else line[i:k]
            if '"' in part:
                return None
            fields.append(part)
            if k < 0:
                return fields
            i = k + 1


def parse_value(name: str, text: str):
    """(ok, value) for one field."""
    if text == "":
        return True, None
    if name == "customer_id":
        return True, text
    if name == "order_date":
        if not re.fullmatch(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", text):
            return False, None
        y, m, d = (int(p) for p in text.split("-"))
        try:
            return True, dt.date(y, m, d)
        except ValueError:
            return False, None
    if name in MONEY:
        return (True, float(text)) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text) else (False, None)
    if re.fullmatch(r"-?[0-9]+", text):
        v = int(text)
        limit = 2**31 if name in INTS else 2**63
        return (-limit <= v < limit), (v if -limit <= v < limit else None)
    return False, None


def parse_file(lines: list[tuple[int, str]]):
    """lines: (line_no, text) of one file -> (orders, invalid line numbers,
    blank count)."""
    lines = sorted(lines)
    header = split_strict(lines[0][1]) if lines and lines[0][0] == 1 else None
    orders, invalid, blank = [], [], 0
    for no, text in lines:
        if no == 1:
            continue
        if text.strip() == "" and re.fullmatch(r"\s*", text):
            blank += 1
            continue
        fields = split_strict(text)
        ok = header is not None and all(c in header for c in ORDER_COLUMNS) \
            and fields is not None and len(fields) == len(header)
        values = {}
        if ok:
            for c in ORDER_COLUMNS:
                good, v = parse_value(c, fields[header.index(c)])
                ok = ok and good
                values[c] = v
        if ok:
            orders.append((no, values))
        else:
            invalid.append(no)
    return orders, invalid, blank
