"""From raw documents to token ids: the steps of a training corpus, in order.

Every step takes the session, what the step before kept, and the folder of the corpus tables, and returns a
DataFrame. All but the last return the columns of ``documents``. ``run`` writes each step's result to the
shared checkpoint folder and hands the written table on, so a lost executor never reaches back over a step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.llm.decontaminate import decontaminate
from keyledger.llm.jobs import GOOD_SCORE, tokenizer_file
from keyledger.llm.pieces import encode_pieces
from keyledger.llm.quality import fit_quality, score_quality
from keyledger.llm.repeats import cut_repeated_passages
from keyledger.llm.similar import keep_one_of_each_group
from keyledger.session import new_work_dir


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model learned from ``labels`` takes for good text."""
    model = fit_quality(docs, spark.read.parquet(sf_dir + "/labels.parquet"))
    return score_quality(docs, model).where(F.col("score") >= GOOD_SCORE).select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_of_each_group(docs)


def unrepeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the passages that an earlier document holds; documents that lose every word go. The
    character count follows the text."""
    cut = cut_repeated_passages(docs)
    text = F.when(F.col("n_removed") > 0, F.trim("text")).otherwise(F.col("text"))
    length = F.when(F.col("n_removed") > 0, F.length(text)).otherwise(F.col("n_chars"))
    return (cut.where("n_removed = 0 or n_removed < n_words")
            .withColumns({"text": text, "n_chars": length.cast("long")}).select(*docs.columns))


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth are benchmark passages."""
    return decontaminate(docs, spark.read.parquet(sf_dir + "/benchmark.parquet"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' SentencePiece ids."""
    return encode_pieces(docs, tokenizer_file("piece_bpe_32k.model")).select("doc_id", "lang", "source", "piece_ids")


STAGES = [
    ("quality classifier", good_documents),
    ("n-gram Jaccard join", distinct_documents),
    ("substring dedup", unrepeated_passages),
    ("benchmark decontamination", uncontaminated_documents),
    ("SentencePiece encoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All steps over ``documents`` in ``sf_dir``; returns the token ids of what is left."""
    folder = new_work_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(sf_dir + "/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = "%s/%d" % (folder, number)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
