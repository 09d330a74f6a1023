"""Small synthetic corpora and shared test helpers."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id long, text string"
SYLLABLES = {
    "en": "th er on an re he in ed nd ing tion wh ly".split(),
    "de": "sch ein ung keit lich ver ge be tz pf ä ö ü ß".split(),
    "ru": "ст но то на ен ов ни ра во ко".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One TWO",
    "É é x y 😀 中文",
    "\x00 nul",
    "same same same same same",
]


def prose(seed: int, words: int = 80, language: str = "en") -> str:
    rng = random.Random(seed)
    tokens = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(words)
    )
    return (
        "".join(
            token + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for token in tokens
        )
        .strip()
        .capitalize()
    )


def junk(seed: int, words: int = 80) -> str:
    """Generate low-quality text using one of three noise patterns, selected by the seed."""
    tokens = prose(seed, words).split()
    return ["### ".join(tokens), "!! ".join(tokens).upper(), " | ".join(tokens)][
        seed % 3
    ]


def documents(spark: SparkSession, texts) -> DataFrame:
    return create_df(spark, DOCUMENT_SCHEMA, list(enumerate(texts)))


def make_labelled_corpus(
    spark: SparkSession, ids: range
) -> tuple[DataFrame, DataFrame]:
    """Return document and label DataFrames. Documents whose ID is a multiple of four are low quality (label 0)."""
    records = [(n, (prose if n % 4 else junk)(n, 60 + n % 90)) for n in ids]
    return create_df(spark, DOCUMENT_SCHEMA, records), create_df(
        spark, "doc_id long, label int", [(n, int(n % 4 > 0)) for n in ids]
    )


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    return df.withColumns({name: F.lit("clash") for name in column_names})


def reference_component_ids(ids: list, has_edge) -> list:
    """Return the minimum ID in each row's connected component. ``has_edge`` is a predicate on two row indices."""
    component_ids, unvisited = [None] * len(ids), set(range(len(ids)))
    while unvisited:
        members = [unvisited.pop()]
        for node in members:
            neighbours = {other for other in unvisited if has_edge(node, other)}
            unvisited -= neighbours
            members.extend(neighbours)
        min_id = min(
            (ids[node] for node in members if ids[node] is not None), default=None
        )
        for node in members:
            component_ids[node] = min_id
    return component_ids


def uses_python(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(
        marker in plan for marker in ("Python", "InArrow", "InPandas", "ExistingRDD")
    )
