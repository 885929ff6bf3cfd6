"""Small test corpora. All texts are synthetic."""

import random
import re
import string

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMAS = {
    "documents": pa.schema({"doc_id": pa.int64(), "text": pa.string()}),
    "labels": pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "conversations": pa.schema(
        {
            "conv_id": pa.int64(),
            "turn": pa.int64(),
            "role": pa.string(),
            "text": pa.string(),
        }
    ),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two  spaces,\n\nthree   lines. \n",
    "nul\x00byte \x1f \x7f",
    "É é ß İ ǅ ﬁ ① Ａ é",
    "no break   wide　  \nnext\u0085 line  end",
    "😀 𝔘𝔫𝔦 漢字かな �",
    "▁mark ▁▁ <s> </s> <unk> <|endoftext|> a<|endoftext|>b it's we'll",
]
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text):
    return (text or "").translate(_LOWER)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(seed, num_words):
    """Generate sentences of common short words and rare long words."""
    rng = random.Random(seed)
    stopwords = "the of and to in it was for".split()
    syllables = "ta re mi lo su ké na vo pi du".split()
    words = (
        (
            rng.choice(stopwords)
            if rng.random() < 0.4
            else "".join(rng.choices(syllables, k=3))
        )
        for _ in range(num_words)
    )
    return " ".join(
        word + rng.choices(["", ",", ".", ".\n"], [17, 1, 1, 1])[0] for word in words
    )


def generate_random_strings(alphabet, count, length_limit=30):
    rng = random.Random(count)
    return [
        "".join(rng.choices(alphabet, k=rng.randrange(length_limit)))
        for _ in range(count)
    ]


def make_edge_case_documents(*extra_texts):
    """Return rows with edge-case texts, a very long text, a duplicate row, a duplicate ID and a null ID."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_prose(0, 250_000), *extra_texts]))
    return [
        *rows,
        (-5, "said twice"),
        (-5, "said twice"),
        (-5, "same id, other text"),
        (None, "no id"),
    ]


def table(table_name, rows):
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[table_name].names, row)) for row in rows], SCHEMAS[table_name]
    )


def create_df(spark, rows, table_name="documents"):
    return spark.createDataFrame(table(table_name, rows))


def write_corpus(output_dir, **tables):
    """Write all corpus tables as Parquet and return the directory path. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def sample(data_root, table_name, scale="sf0.01"):
    arrow_table = pq.read_table(
        data_root / scale / f"{table_name}.parquet", columns=SCHEMAS[table_name].names
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def collect_sorted_rows(df, *names):
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return sort_rows(
        tuple(row.values()) for row in df.select(*names or "*").toArrow().to_pylist()
    )


def sort_rows(rows):
    return sorted(rows, key=repr)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def runs_python(df):
    return bool(re.search("Python|Pandas|InArrow|ExistingRDD", get_physical_plan(df)))
