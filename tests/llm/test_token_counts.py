import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from somasift.llm.token_counts import count_tokens
from tests.support import collect_sorted_rows

EOS_TOKEN_ID = 0x0102


def iter_document_spans(file_name, token_ids):
    start = doc_no = 0
    for pos, token in enumerate(token_ids):
        if token == EOS_TOKEN_ID:
            yield file_name, doc_no, start, pos - start, True
            start, doc_no = pos + 1, doc_no + 1
    if start < len(token_ids):
        yield file_name, doc_no, start, len(token_ids) - start, False


@pytest.mark.parametrize(
    ("id_type", "block_tokens"), [("<u2", 1), ("<u2", 7), ("<u4", 1000)]
)
def test_document_spans_across_blocks_match_sequential_scan(
    spark, tmp_path, id_type, block_tokens
):
    # The EOS byte sequence also appears across the boundary between these two token IDs.
    false_eos_pair = [0x0200, 0x0001]
    files = {
        "random": random.Random(3).choices(
            [*false_eos_pair, 9, EOS_TOKEN_ID], [3, 3, 3, 1], k=600
        ),
        "long": [5] * 2500 + [EOS_TOKEN_ID] + [5] * 13,
        "only_ends": [EOS_TOKEN_ID] * 14,
        "same_again": [EOS_TOKEN_ID] * 14,
        "no_end": [5] * 21,
        "empty": [],
    }
    input_dir = tmp_path / "flat files"
    input_dir.mkdir()
    for name, ids in files.items():
        np.array(ids, id_type).tofile(input_dir / name)
    counts_df = count_tokens(spark, str(input_dir), EOS_TOKEN_ID, id_type, block_tokens)
    actual = collect_sorted_rows(
        counts_df.withColumn("file", F.substring_index("file", "/", -1))
    )
    assert actual == sorted(
        row for name, ids in files.items() for row in iter_document_spans(name, ids)
    )


def test_empty_directory_returns_no_rows_and_truncated_id_raises(spark, tmp_path):
    assert count_tokens(spark, str(tmp_path), EOS_TOKEN_ID).count() == 0
    (tmp_path / "cut").write_bytes(b"abc")
    with pytest.raises(Exception, match="middle of an id"):
        count_tokens(spark, str(tmp_path), EOS_TOKEN_ID)
