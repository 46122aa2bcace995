"""Small documents for the tests of this folder; all texts, names and numbers in them are made up."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "text string, doc_id bigint, fingerprint string, words int"


def lower(text: str | None) -> str:
    """A-Z in lower case and nothing else."""
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def texts(seed: int = 1, count: int = 60) -> list[str | None]:
    """Random texts with copies, near copies, nulls, empty and white texts, odd spaces and one very long text."""
    dice = random.Random(seed)
    words = ["alpha", "Beta", "gamma,", "delta.", "ÉTÉ", "straße", "x", "1984", "#tag", "日本", "zeta"]
    made = [" ".join(dice.choice(words) for _ in range(dice.choice([1, 2, 9, 40, 120]))) for _ in range(count)]
    made += [made[3], made[3], made[4] + " more", made[5].replace(" ", "  \n"), made[6].upper()]
    return made + [None, "", " \t\n", "one", "two words", " ".join(made[:20]) * 30]


def documents(spark: SparkSession, values: list[str | None]) -> DataFrame:
    """Documents numbered from -3 up, the first one twice, with columns that have names used elsewhere."""
    rows = [(text, k - 3, "own", 7) for k, text in enumerate(values)]
    return spark.createDataFrame([*rows, rows[0]], SCHEMA).repartition(4)


def empty(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SCHEMA)
