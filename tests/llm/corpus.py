"""Small synthetic corpora and brute-force reference helpers for testing the operators."""

import random
import re
from itertools import combinations

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.helpers import make_df

DOCUMENT_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    "doc key Node name parts cut epoch spans spans_key kept kept_key lines numbers rest place"
    " length size rank score predicted n_words n_chars width row column content start piece"
    " serial lane"
)


def make_documents(spark, texts):
    """Build a documents DataFrame from texts (numbered from 0) or (doc_id, text) pairs."""
    rows = [
        text if isinstance(text, tuple) else (n, text) for n, text in enumerate(texts)
    ]
    return make_df(spark, DOCUMENT_SCHEMA, rows).repartition(3)


def with_conflicting_columns(df):
    return df.withColumns(
        {name: F.lit("other") for name in CONFLICTING_COLUMNS.split()}
    )


def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, num_words, vocab_size=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def find_connected_components(items, has_edge):
    """Return, for each item, the indices of all items in its connected component."""
    components = [{n} for n in range(len(items))]
    for a, b in combinations(range(len(items)), 2):
        if components[a] is not components[b] and has_edge(items[a], items[b]):
            merged = components[a] | components[b]
            for member in merged:
                components[member] = merged
    return components


def uses_python_udf(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Pandas|InArrow", plan))
