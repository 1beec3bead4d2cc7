"""Convert the nodes of a scoring pass to arrays and share them between tasks through files.

This module depends only on NumPy and PyArrow and is pickled by value, so the library does not
need to be installed on executors.
"""

import io
import itertools
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem

NODE_ORDER = ("model_no", "tree_no", "depth", "node_id")
PACKED_SCHEMA = (
    "pass_no long, model_no long, is_whole boolean, trees array<array<binary>>"
)


class StoredPass(NamedTuple):
    """A Parquet file holding one pass serialized by `pack`. Unlike a broadcast, it caches nothing."""

    uri: str

    @property
    def value(self) -> list[tuple]:
        with self.open() as file:
            (packed,) = pq.ParquetFile(file).read(use_threads=False).to_pylist()
        trees = [
            [np.load(io.BytesIO(array_bytes)) for array_bytes in tree]
            for tree in packed["trees"]
        ]
        if packed["is_whole"]:
            return [(packed["model_no"], trees, None)]
        return [(packed["model_no"], [], trees[0])]

    def open(self) -> pa.NativeFile:
        scheme, _, rest = self.uri.partition(":")
        filesystem, path = FileSystem.from_uri(
            f"s3:{rest}" if scheme == "s3a" else self.uri
        )
        return filesystem.open_input_file(path)

    def is_readable(self) -> bool:
        """Return whether PyArrow can open the file. It cannot access every file system Spark can."""
        try:
            self.open().close()
        except (pa.ArrowException, OSError):
            return False
        return True


def pack(nodes: pa.Table) -> pa.Table:
    """Serialize a pass into one row. A pass holds complete trees of one model or one partial tree."""
    ((model_no, complete_trees, partial_tree),) = iter_model_shards(nodes)
    fields = (
        nodes["pass_no"][0].as_py(),
        model_no,
        not partial_tree,
        list(map(_serialize_arrays, complete_trees or [partial_tree])),
    )
    return pa.table(
        [[field] for field in fields], ["pass_no", "model_no", "is_whole", "trees"]
    )


def iter_model_shards(nodes: pa.Table) -> Iterator[tuple]:
    """Yield the nodes of a pass as `trees.ModelShard`s, grouping a model's complete trees."""
    sorted_nodes = nodes.sort_by([(name, "ascending") for name in NODE_ORDER])
    columns = {
        name: sorted_nodes[name].to_numpy() for name in sorted_nodes.column_names
    }
    tree_offsets = (
        np.flatnonzero(np.diff(columns["model_no"]) | np.diff(columns["tree_no"])) + 1
    )
    trees = (
        {name: values[start:end] for name, values in columns.items()}
        for start, end in itertools.pairwise([0, *tree_offsets, len(sorted_nodes)])
    )

    def get_shard_key(tree: dict[str, np.ndarray]) -> tuple[int, bool]:
        has_all_children = (
            len(tree["depth"]) == 2 * np.count_nonzero(tree["feature_no"]) + 1
        )
        return int(tree["model_no"][0]), tree["depth"][0] == 0 and has_all_children

    for (model_no, is_complete), group in itertools.groupby(trees, get_shard_key):
        if is_complete:
            yield model_no, list(map(_to_tree_arrays, group)), None
        else:
            yield from ((model_no, [], _subtrees(tree)) for tree in group)


def gathered(batches: Iterable[tuple], n_rows: int) -> Iterator[list[pa.Array]]:
    """Coalesce consecutive batches into batches of at least `n_rows` rows. The last may be smaller."""
    buffer, n_buffered = [], 0
    for columns in batches:
        buffer.append(columns)
        if (n_buffered := n_buffered + len(columns[0])) >= n_rows:
            coalesced = list(map(pa.concat_arrays, zip(*buffer)))
            buffer = []
            n_buffered = 0
            yield coalesced
    if n_buffered:
        yield list(map(pa.concat_arrays, zip(*buffer)))


def _serialize_arrays(arrays: Iterable[np.ndarray]) -> list[bytes]:
    serialized = []
    for array in arrays:
        np.save(buffer := io.BytesIO(), array)
        serialized.append(buffer.getvalue())
    return serialized


def _to_tree_arrays(tree: dict[str, np.ndarray]) -> tuple[np.ndarray, ...]:
    sort_indices = np.argsort(tree["node_id"]).astype(np.int32)
    left, right = (
        sort_indices[
            np.searchsorted(tree["node_id"], tree[child_column], sorter=sort_indices)
        ]
        for child_column in ("left_id", "right_id")
    )
    return tree["feature_no"] - 1, tree["threshold"], left, right, tree["p_somatic"]


def _subtrees(tree: dict[str, np.ndarray]) -> tuple[np.ndarray, ...]:
    sort_indices = np.argsort(tree["node_id"])
    columns = (
        tree[name][sort_indices]
        for name in ("threshold", "left_id", "right_id", "p_somatic")
    )
    root_id = tree["node_id"][tree["depth"] == 0]
    return (
        tree["node_id"][sort_indices],
        tree["feature_no"][sort_indices] - 1,
        *columns,
        root_id,
    )
