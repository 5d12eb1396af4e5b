"""Helpers that build synthetic text and edge-case DataFrames for the corpus tests."""

import random
import re

import pyarrow as pa
from pyspark.sql import functions as F

SYLLABLES = "ka lo mi ne su ra ti vo ze ba do fu gé ño 字".split()

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "id size count token block row rank order partition segment fields blob found rules label features evidence "
    "section n total head start end page common fork a.b"
).split()


def words(num_words, seed):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(num_words, seed):
    return " ".join(words(num_words, seed))


def replace_random_words(text, num_edits, seed):
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, tokens = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = f"x{rng.randrange(10**6)}"
    return " ".join(tokens)


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark, texts, **columns):
    """Create a documents DataFrame from a list of texts, with sequential IDs from 0 unless ``doc_id`` is given."""
    ids = pa.array(columns.pop("doc_id", range(len(texts))), pa.int64())
    extra_columns = {
        name: pa.array(values, pa.string()) for name, values in columns.items()
    }
    return spark.createDataFrame(
        pa.table({"doc_id": ids, "text": pa.array(texts, pa.string()), **extra_columns})
    )


def labels(spark, values, doc_id=None):
    ids = range(len(values)) if doc_id is None else doc_id
    return spark.createDataFrame(
        pa.table(
            {"doc_id": pa.array(ids, pa.int64()), "label": pa.array(values, pa.int32())}
        )
    )


def with_conflicting_columns(docs, *extra_names):
    return docs.select(
        "*",
        *(F.lit("extra").alias(name) for name in (*CONFLICTING_COLUMNS, *extra_names)),
    )


def collect_by_id(result):
    rows = result.collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
