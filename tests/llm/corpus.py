"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

import pyarrow as pa

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "a\u00a0b \u2003 c\x1fd",
    "Ünï 😀 \x00 漢字\n\n",
]

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu za".split()


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def terms(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def generate_words(count, seed):
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(num_words, seed):
    return " ".join(generate_words(num_words, seed))


def document_frame(spark, rows, num_partitions=3):
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows."""
    records = [
        {
            "doc_id": doc_id,
            "text": text,
            "source": rest[0] if rest else "web",
            "n_chars": None if text is None else len(text),
        }
        for doc_id, text, *rest in rows
    ]
    table = pa.Table.from_pylist(records, DOCUMENT_SCHEMA)
    return spark.createDataFrame(table).repartition(num_partitions)


def collect_by_doc_id(df):
    return {row.doc_id: row for row in df.collect()}
