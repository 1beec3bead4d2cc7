"""Count tokens per document in flat, unindexed token files.

Files are split into blocks, and tasks scan their blocks for the end-of-document id. A prefix scan
over one summary row per block then gives the number of preceding documents and the start offset of
the block's first document, even if it began many blocks earlier. No tokens are shuffled.
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from somasift.errors import ConfigError, InputError
from somasift.llm.arrays import list_column
from somasift.llm.raw_files import open_file, read_items
from somasift.llm.tasks import Batches, map_batches, shuffle_partitions, store


def count_tokens(
    spark: SparkSession,
    location: str,
    end_id: int,
    id_type: str = "<u2",
    block_tokens: int = 1 << 22,
) -> DataFrame:
    """Return one row per document in the files at `location`, which hold only `id_type` token ids.

    The columns are `file`, `doc_no` and `start` (both zero-based within the file), `n_tokens`
    (excluding the end id) and `terminated`. Two consecutive end ids delimit an empty document. Ids
    after a file's last end id form a document with `terminated` set to false. Empty files yield no
    rows, and a file truncated in the middle of an id raises an error.
    """
    dtype = np.dtype(id_type)
    if block_tokens < 1 or not 0 <= end_id <= np.iinfo(dtype).max:
        raise ConfigError(
            "blocks need a token at least, and the end id must fit the type of ids"
        )

    def scan_blocks(batches: Batches) -> Batches:
        for batch in batches:
            for row_index, block in enumerate(batch.to_pylist()):
                ends = _find_document_ends(block, dtype, end_id, block_tokens)
                ends_column = list_column(ends, np.array([0, len(ends)]))
                yield batch.slice(row_index, 1).append_column("ends", ends_column)

    files = spark.read.format("binaryFile").load(location).filter("length > 0")
    blocks = files.selectExpr(
        "_metadata.file_path AS file",
        "length AS n_bytes",
        f"explode(sequence(0L, (length - 1) DIV {dtype.itemsize}, {block_tokens}L)) AS first",
    ).repartition(shuffle_partitions(spark), "file", "first")
    schema = "file string, n_bytes long, first long, ends array<long>"
    scanned_blocks = store(
        map_batches(blocks, scan_blocks, schema).selectExpr(
            "*", "size(ends) AS n_ends", "array_max(ends) AS last_end"
        )
    )

    preceding_window = (
        Window.partitionBy("file")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = scanned_blocks.select(
        "file",
        "first",
        F.coalesce(F.sum("n_ends").over(preceding_window), F.lit(0)).alias(
            "docs_before"
        ),
        F.coalesce(F.max("last_end").over(preceding_window), F.lit(-1)).alias(
            "end_before"
        ),
    )
    start_expr = "coalesce(get(ends, n - 1), end_before) + 1"
    spans_expr = f"transform(ends, (stop, n) -> named_struct('start', {start_expr}, 'stop', stop))"
    documents = scanned_blocks.join(block_offsets, ["file", "first"]).selectExpr(
        "file", "n_bytes", "docs_before", f"posexplode({spans_expr}) AS (n, span)"
    )
    return documents.selectExpr(
        "file",
        "docs_before + n AS doc_no",
        "span.start",
        "span.stop - span.start AS n_tokens",
        f"span.stop * {dtype.itemsize} < n_bytes AS terminated",
    )


def _find_document_ends(
    block: dict, dtype: np.dtype, end_id: int, block_tokens: int
) -> np.ndarray:
    """Return the token offsets of a block's end ids. EOF also ends an unterminated document."""
    n_ids, trailing_bytes = divmod(block["n_bytes"], dtype.itemsize)
    if trailing_bytes:
        raise InputError(f"{block['file']} stops in the middle of an id")
    block_start = block["first"]
    with open_file(block["file"]) as file:
        ids = read_items(
            file,
            dtype,
            block_start * dtype.itemsize,
            min(block_tokens, n_ids - block_start),
        )
    ends = block_start + np.flatnonzero(ids == end_id)
    is_unterminated = block_start + len(ids) == n_ids and ids[-1] != end_id
    return np.append(ends, n_ids) if is_unterminated else ends
