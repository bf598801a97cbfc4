"""Job entry points that run each operator on a full table from an input directory."""

import hashlib
import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from fundgauge.llm.byte_bpe import decode, encode
from fundgauge.llm.chat import format_preference_pairs, infer_preference_sides
from fundgauge.llm.embedding_dedup import link_embeddings
from fundgauge.llm.exact_dedup import find_exact_duplicates
from fundgauge.llm.frames import HOLDOUT_CONDITION, job
from fundgauge.llm.html_extraction import extract_main_text
from fundgauge.llm.language import fit_language_model, identify_languages
from fundgauge.llm.lexical_search import search
from fundgauge.llm.mixing import replicate, compute_source_rates
from fundgauge.llm.near_dedup import find_near_duplicates
from fundgauge.llm.packing import pack_sequences
from fundgauge.llm.substring_dedup import remove_duplicate_spans
from fundgauge.llm.tokens import tokenize_into_pieces
from fundgauge.llm.toxicity import fit_lexicon, score_toxicity
from fundgauge.llm.vector_codes import compress, with_label_errors

TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_50k.tiktoken"

_HOLDOUT_COLUMN = f"coalesce({HOLDOUT_CONDITION}, false) AS held_out"


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read the Parquet table at ``<input_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return a vocabulary file's path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / filename)


def tokenize_and_pack(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize ``docs`` and pack them into 2,048-token sequences, with a CRC32 of each piece's ids."""
    pieces = tokenize_into_pieces(docs, tokenizer_path(TOKENIZER_FILE, tokenizer_dir))
    return pack_sequences(
        pieces.selectExpr("* EXCEPT (ids)", "crc32(ids) AS ids_crc32")
    )


@job
def exact_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring whitespace.

    The longer documents are indexed as the history, and all documents are then looked up in it.
    """
    return find_exact_duplicates(read_table(spark, sf_dir, "documents")).selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        "lower(hex(digest)) AS text_sha256",
        "in_history",
    )


@job
def html_extraction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each page's main text, dropping navigation, ads, comments and markup."""
    pages = extract_main_text(read_table(spark, sf_dir, "pages"))
    texts = pages.selectExpr("page_id", "url", "array_join(blocks, ' ') AS text")
    return texts.selectExpr("*", "bigint(length(text)) AS n_chars")


@job
def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove long paragraphs and passages that also appear in an earlier document."""
    return remove_duplicate_spans(read_table(spark, sf_dir, "documents"))


@job
def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a shuffled mix that weights each source by the square root of its character count."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "source", "text")
    mix = replicate(docs, compute_source_rates(docs))
    return mix.select("document.*", "copy", "target_weight", "rate", "shuffle_key")


@job
def sequence_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document piece to a training sequence and an offset within it."""
    return tokenize_and_pack(read_table(spark, sf_dir, "documents"))


@job
def toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon fitted on labels outside the holdout set."""
    docs = read_table(spark, sf_dir, "documents")
    scores = score_toxicity(
        docs, fit_lexicon(docs, read_table(spark, sf_dir, "labels"))
    )
    return scores.selectExpr(
        "doc_id", _HOLDOUT_COLUMN, "score", "int(score >= 0.5) AS predicted"
    )


@job
def near_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label each document with the smallest id in its connected component of near-duplicates."""
    return find_near_duplicates(read_table(spark, sf_dir, "documents")).drop("row_key")


@job
def preference_formatting(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format each logged conversation as a prompt, its final answer and the turns in between."""
    return format_preference_pairs(
        infer_preference_sides(read_table(spark, sf_dir, "conversations"))
    )


@job
def embedding_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count and the smallest id among those duplicates."""
    return link_embeddings(read_table(spark, sf_dir, "embeddings")).vectors


@job
def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on documents outside the holdout set."""
    docs = read_table(spark, sf_dir, "documents")
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(f"NOT ({HOLDOUT_CONDITION})"))
    )
    return predictions.selectExpr("doc_id", _HOLDOUT_COLUMN, "lang_pred", "score")


@job
def vector_compression(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quantize each finite vector to an eight-part code, with per-vector and per-label errors."""
    codes, codebooks = compress(read_table(spark, sf_dir, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, codebooks.flat)).encode()).hexdigest()
    return with_label_errors(codes).selectExpr(
        "row.vec_id",
        "lower(hex(code)) AS code",
        "error",
        "label_error",
        f"'{digest}' AS codebooks_sha256",
    )


@job
def bpe_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    ranks_path = tokenizer_path(RANKS_FILE, tokenizer_dir)
    return decode(
        encode(read_table(spark, sf_dir, "documents"), ranks_path), ranks_path
    ).selectExpr(
        "doc_id",
        "length(ids) DIV 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


@job
def lexical_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten documents by BM25 score for each benchmark item."""
    return search(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
