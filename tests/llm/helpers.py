"""Small tables with odd rows; all texts are made up for the tests."""

import random

from pyspark.sql import DataFrame, SparkSession

WORDS = [f"{a}{b}" for a in ("lo", "ra", "mi", "tes", "Qu", "én") for b in ("n", "ta", "ris", "o", "ve", "du")]


def sentence(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(words))


def odd_texts() -> list[str | None]:
    rng = random.Random(7)
    base = sentence(rng, 60)
    return [None, "", " ", "\t\n", "one", "a b c d", base, base, base.replace(" ", "  \n "), base.upper(), base + " tail", "x" * 3000,
            "  lead  and   runs\n \n end ", "<|endoftext|> it's 12 34!! 日本語 \x1c\x1d", "ab" * 40, sentence(rng, 5000), None, "!!! ??? ...",
            *(sentence(rng, rng.randint(1, 90)) for _ in range(30)), "a  ", "a\n ", "  "]


def documents(spark: SparkSession, texts: list[str | None], **more: str) -> DataFrame:
    """doc_id and text, with columns whose names operators may use themselves."""
    rows = [(i, text, "other", i, "other") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, n long, row string")
