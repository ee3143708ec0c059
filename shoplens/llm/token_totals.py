"""Token totals by source, language and tokenizer version, kept current by deltas.

Counts are additive, so the totals are never recomputed: every batch of
changes is reduced to signed sums and added under the batch's name. A batch
that is committed again, after a failure or by mistake, counts once.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KEYS = ("source", "lang", "version")
# How the rank files' vocabularies expect text to be split.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks of a byte-pair vocabulary, one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def count_tokens(docs: DataFrame, ranks: Mapping[bytes, int], text_col: str = "text", result: str = "tokens") -> DataFrame:
    """Add the number of tokens of each whole text; NULL texts have none.

    The vocabulary has a fixed size and is sent to the tasks. An existing
    column ``result`` is replaced.
    """
    names = [c for c in docs.columns if c.lower() != result.lower()]
    docs = docs.select(*[F.col(f"`{c}`") for c in names])
    schema = docs.withColumn(result, F.lit(0).cast("long")).schema
    shared = docs.sparkSession.sparkContext.broadcast(dict(ranks))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        coder = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=shared.value, special_tokens={})
        for batch in batches:
            sizes = np.fromiter(
                (len(coder.encode_ordinary(text.as_py() or "")) for text in batch[text_col]), np.int64, batch.num_rows
            )
            kept = [batch[c] for c in names if c != text_col]
            columns = dict(zip([c for c in names if c != text_col], kept, strict=True)) | {text_col: batch[text_col]}
            yield pa.RecordBatch.from_arrays([*(columns[c] for c in names), pa.array(sizes)], [*names, result])

    return docs.mapInArrow(count, schema)


def deltas(changes: DataFrame) -> DataFrame:
    """Signed sums of ``changes`` (source, lang, version, before, after).

    ``before`` and ``after`` are a document's token counts: an insert has no
    ``before``, a delete no ``after``, a revised count has both. Rows with
    neither change nothing. NULL sources and languages are groups of their own.
    """
    there, was = F.col("after").isNotNull().cast("long"), F.col("before").isNotNull().cast("long")
    tokens = F.coalesce("after", F.lit(0)) - F.coalesce("before", F.lit(0))
    return changes.groupBy(*KEYS).agg(F.sum(there - was).alias("documents"), F.sum(tokens).cast("long").alias("tokens"))


def commit(changes: DataFrame, folder: str, batch: str) -> bool:
    """Add a batch of changes to the totals in ``folder``; returns whether it was new.

    The batch's folder is complete only once Spark has marked it so. A batch
    left incomplete by a failure is written anew, a complete one stays as it is.
    """
    spark = changes.sparkSession
    # Spark's own file layer, so any store that holds the tables will do.
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/batch={batch}/_SUCCESS")
    if hadoop.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hadoop):
        return False
    deltas(changes).coalesce(1).write.mode("overwrite").parquet(f"{folder}/batch={batch}")
    return True


def totals(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens per source, language and tokenizer version.

    Groups whose documents are all gone are left out.
    """
    rows = spark.read.option("basePath", folder).parquet(f"{folder}/batch=*")
    sums = rows.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return sums.where("documents <> 0 or tokens <> 0")
