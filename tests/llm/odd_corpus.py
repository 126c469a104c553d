"""Small test corpora. All text is synthetic, including any PII."""

import random
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    kept size copies rate target weight spans text_hash fingerprint first count label draw content
    metadata features probability host variant signature n_tokens clean_text n_words start end
    _text _salt _copy _new_text _aside_0 _aside_5 origin shard position row.text
""".split()

_VOCABULARY = [
    "".join(parts) for parts in product("bdklmnrst", "aeiou", ("", "n", "lo", "sé"))
]


def prose(seed, words=60):
    """Generate clean text with ten words per sentence and three sentences per line."""
    rng = random.Random(seed)
    sentences = [" ".join(rng.choices(_VOCABULARY, k=10)) for _ in range(words // 10)]
    separators = (".\n" if index % 3 == 2 else ". " for index in range(len(sentences)))
    return "".join(
        sentence.capitalize() + separator
        for sentence, separator in zip(sentences, separators)
    ).rstrip()


def make_document(doc_id, text, source="web"):
    return (doc_id, text, "en", source, None if text is None else len(text))


# Covers nulls in every column; empty, blank and very long text; and duplicate IDs and rows.
EDGE_CASE_ROWS = [
    make_document(1, prose(1)),
    make_document(2, None),
    make_document(3, ""),
    make_document(4, " \t\r\n\x0b\x0c "),
    make_document(5, prose(5, words=50_000), "books"),
    make_document(6, prose(6)),
    make_document(6, prose(6)),
    make_document(7, prose(7)),
    make_document(7, prose(70) + "\n" + prose(1)),
    make_document(8, prose(1), None),
    make_document(None, prose(9)),
    make_document(None, prose(10) + " Write to ada@example.org today."),
    make_document(
        -3, "İΣ ΟΔΟΣ e\u0301 \u00a0 😀😀 a\x00b <|endoftext|>x It's 12,5 \u2003 ǅ"
    ),
    make_document(2**62, "one"),
    (11, prose(11), None, "web", None),
    (None, None, None, None, None),
]


def make_arrow_documents(rows):
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )


def documents(spark, rows):
    return spark.createDataFrame(make_arrow_documents(rows)).coalesce(3)


def documents_from_texts(spark, *texts):
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return documents(spark, [make_document(*row) for row in enumerate(texts)])


def with_conflicting_columns(df):
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMN_NAMES})


def write_documents(data_dir, rows):
    pq.write_table(make_arrow_documents(rows), data_dir / "documents.parquet")
    return str(data_dir)


def uses_python_udf(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(keyword in plan for keyword in ("Python", "Pandas", "InArrow"))
