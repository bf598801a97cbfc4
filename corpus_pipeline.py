"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage processes texts of any length without truncation and returns no rows for empty input.
All but the last return rows of their input with every column preserved, regardless of its name.
"""

from pyspark.sql import DataFrame, SparkSession

from fundgauge.llm.exact_dedup import drop_exact_duplicates
from fundgauge.llm.frames import job, scratch_tables, materialize
from fundgauge.llm.mixing import mix_sources
from fundgauge.llm.near_dedup import drop_near_duplicates
from fundgauge.llm.queries import tokenize_and_pack, read_table
from fundgauge.llm.toxicity import drop_toxic, fit_lexicon


@job
def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a lexicon fitted on their labels in ``sf_dir``.

    A score of exactly 0.5 counts as toxic. Null and empty texts are kept, and scoring accounts for
    the length of very long texts. Rows are scored independently, even duplicates and null ids.
    """
    return drop_toxic(docs, fit_lexicon(docs, read_table(spark, sf_dir, "labels")))


@job
def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents whose texts differ only in whitespace.

    Keeps the longest text, breaking ties by smallest id, nulls last. Null, empty and blank texts
    compare equal, very long texts are compared in full, and duplicate rows are kept once.
    """
    return drop_exact_duplicates(docs)


@job
def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Null ids sort last, and rows tied for the smallest id are all kept if their texts differ. Texts
    without words are kept, very long texts are compared in full, and duplicate rows are kept once.
    """
    return drop_near_duplicates(docs)


@job
def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to weight each source by the square root of its size.

    Null is treated as a separate source. A null text has size 0, very long texts count in full,
    and a source of size 0 contributes no rows. Rows with the same id, text and source get the same
    number of copies.
    """
    return mix_sources(docs)


@job
def sequence_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including upsampled copies, and pack the chunks into full sequences.

    A null or empty text yields only the end token, and a very long text is split into many chunks.
    Chunks of equal length are packed in id order. Duplicate rows are each packed, null ids are
    preserved, and other columns are ignored.
    """
    return tokenize_and_pack(docs)


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("source_mix", source_mix),
    ("sequence_packing", sequence_packing),
]


@job
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result to shared storage.

    Intermediate results are cleaned up; only the final result is retained.
    """
    docs = read_table(spark, sf_dir, "documents")
    with scratch_tables(spark) as persist_result:
        for _, stage in STAGES[:-1]:
            docs = materialize(stage(spark, docs, sf_dir))
        _, last_stage = STAGES[-1]
        return persist_result(last_stage(spark, docs, sf_dir))
