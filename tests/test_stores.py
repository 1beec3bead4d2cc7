"""Tests for persisted outputs across reruns, interruptions and partial rebuilds."""

import re

import pytest
from somasift.errors import CheckError
from somasift.plans import resources, stages
from somasift.sources.outputs import read_table
from somasift.sources.tables import Tables
from tests.support import make_df


def test_built_panel_histogram_is_readable_as_input(spark, awkward, out):
    histogram_df = resources.build_panel_histogram(spark, awkward, out)
    assert Tables(spark, out)["panel_histogram"].count() == histogram_df.count()


def test_duplicated_row_fails_contig_row_count_check(spark):
    before_df = make_df(spark, "chrom string", ["1", "2"])
    with pytest.raises(CheckError, match="contig 2 changed by .1"):
        stages.check_rows_per_contig(
            before_df, make_df(spark, "chrom string", ["1", "2", "2"])
        )
