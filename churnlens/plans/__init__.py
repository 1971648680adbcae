"""Runnable jobs: each reads the tables of a data folder and returns a
DataFrame; model training, evaluation and scoring live in ``training``."""
