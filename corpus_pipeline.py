"""Corpus preprocessing pipeline: language filtering, deduplication, source mixing and tokenization.

Each stage consumes the full output of the previous one. Its result is written to Parquet and read
back, so losing an executor recomputes at most part of one stage.

All stages accept nulls in any column, duplicate rows and empty tables, as documented by their
operators. Extra columns pass through unchanged regardless of name, except for the two that the last
stage adds.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from tallyfold.llm.exact_dedup import drop_exact_duplicates
from tallyfold.llm.jobs import (
    SENTENCEPIECE_MODEL_FILE,
    SOURCE_WEIGHTS,
    resolve_tokenizer_path,
)
from tallyfold.llm.language import fit_language_model, identify_language
from tallyfold.llm.mixing import mix_sources
from tallyfold.llm.pieces import encode_pieces
from tallyfold.llm.samples import is_held_out
from tallyfold.llm.simhash import drop_near_duplicates
from tallyfold.llm.tables import DOCUMENTS
from tallyfold.sources.output import JobOutput
from tallyfold.sources.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the documents' labels and filter out the documents it rejects.

    Texts with no letters are dropped. Unlabeled documents can be kept, but the result is empty if
    no document has a label.
    """
    model = fit_language_model(docs.filter(~is_held_out("doc_id")))
    prefixed_df = docs.toDF(*[f"input_{name}" for name in docs.columns])
    scored_df = identify_language(prefixed_df, model, text_col="input_text")
    return (
        scored_df.filter("NOT rejected")
        .drop("lang_pred", "score", "rejected")
        .toDF(*docs.columns)
    )


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping one row with the smallest id."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per connected component of SimHash near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its weight. A document appears up to three times with the same id."""
    return mix_sources(docs, SOURCE_WEIGHTS, budget=1.0, max_repeats=3).documents()


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with its SentencePiece token ``ids`` and token count, ``n_tokens``."""
    encoded_df = encode_pieces(docs, resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE))
    return encoded_df.drop("text").withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_one_exact_copy),
    ("simhash_near_dedup", keep_one_near_copy),
    ("source_mixing", mix_to_weights),
    ("sentencepiece_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each stage's result under ``output``."""
    job_output = JobOutput(spark, output, "corpus_pipeline")
    docs = read_table(spark, sf_dir, DOCUMENTS, spread=True)
    for name, stage in STAGES:
        docs = job_output.table(name, stage(spark, docs, sf_dir))
    return docs
