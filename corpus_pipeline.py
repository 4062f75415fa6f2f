"""From raw documents to training samples: filter, deduplicate, decontaminate and encode a corpus.

Every stage takes the session, the documents that the stage before it kept, and
the folder of the other tables (``labels``, ``benchmark``). All but the last
return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import decontamination, near_duplicates, repeats, subwords, toxicity
from pitwall.session import run_folder

#: Documents at least this likely to be toxic are rejected.
TOXIC_FROM = 0.5
#: Passages of so many words are cut where they repeat.
PASSAGE_WORDS = 51


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity model, trained on the labelled ones, rejects."""
    model = toxicity.train(spark, sf_dir, docs)
    return docs.where(toxicity.probability(model, F.col("text")) < TOXIC_FROM)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents linked by 80% common five-word shingles keep the one with the smallest id."""
    return near_duplicates.one_per_group(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut every passage of over 50 words, or of 400 bytes, that occurs more than once out of the texts; ``n_chars`` follows."""
    shortest = 2 * PASSAGE_WORDS - 1  # one letter a word, and the blanks between
    left = repeats.remove_repeats(docs, length=shortest, whole_characters=True, least_words=PASSAGE_WORDS)
    text = F.when(F.col("repeats.n_removed") > 0, F.col("repeats.kept").cast("string")).otherwise(F.col("text"))
    changed = left.withColumn("text", text)
    if "n_chars" in docs.columns:
        size = F.when(F.col("repeats.n_removed") > 0, F.char_length("text")).otherwise(F.col("n_chars"))
        changed = changed.withColumn("n_chars", size.cast(docs.schema["n_chars"].dataType))
    return changed.select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return docs.where(F.size(decontamination.overlaps(benchmark, F.col("text"))) == 0)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Two sampled segmentations of every document as SentencePiece ids."""
    vocabulary = subwords.Vocabulary(subwords.default_model())
    return subwords.sampled_segmentations(docs.select("doc_id", "lang", "source", "text"), "text", "doc_id", vocabulary)


STAGES = [
    ("toxicity", reject_toxic),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeats),
    ("benchmark decontamination", drop_contaminated),
    ("subword encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is written to the shared work folder and read back."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
