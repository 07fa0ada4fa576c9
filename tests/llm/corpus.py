"""Texts and tables that are made up for the tests."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

from foldsafe.llm.tables import SCHEMAS

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t",
    "a",
    " leading, double  and trailing spaces ",
    "it's 12,345.6 o'clock\r\nnext\n line \n\n end",
    "no  break  space, em  space 　 and \x85 more\x1c x\x00 y",
    "ÉCOLE İstanbul ΟΔΟΣ é ́x ﬁ 日本語 テキスト 👩‍👩‍👧 ▁ a▁ b ▁c",
    "<s> <|endoftext|> a<|startoftext|>b </s> <unk>",
    "repeated row",
    "repeated row",
    "x" * 20_000,
    " ".join(f"word{n % 977} and" for n in range(30_000)),
]

SYLLABLES = {
    "aa": "ka ki ku ta ti tu na ni nu ma mi".split(),
    "bb": "sch ung ber keit pf ach ein tz lich".split(),
    "cc": "ло ми ра ве до ну ска про".split(),
}


def generate_text(rng: random.Random, n_words: int, language: str = "aa") -> str:
    syllables = SYLLABLES[language]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(words)


def make_documents_df(spark, texts):
    return spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string"
    ).coalesce(2)


def collect_sorted(df):
    return sorted(df.collect(), key=lambda row: row.doc_id)


def write_corpus(data_dir, documents=(), labels=(), embeddings=()) -> str:
    arrow_types = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}
    arrow_types["array<float>"] = pa.list_(pa.float32())
    for name, rows in {
        "documents": documents,
        "labels": labels,
        "embeddings": embeddings,
    }.items():
        fields = [field.split() for field in SCHEMAS[name].split(",")]
        columns = {
            column: pa.array([row[i] for row in rows], arrow_types[type_name])
            for i, (column, type_name) in enumerate(fields)
        }
        pq.write_table(pa.table(columns), f"{data_dir}/{name}.parquet")
    return str(data_dir)


def write_texts(data_dir, texts) -> str:
    return write_corpus(
        data_dir,
        [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)],
    )


def read_sample_texts(data_dir: str) -> list[str]:
    return (
        pq.read_table(f"{data_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
