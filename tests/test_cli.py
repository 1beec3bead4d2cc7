"""Tests for the command-line interface, using synthetic input files."""

import pyarrow.parquet as pq
import pytest

from somasift import cli
from somasift.schemas import CALLER_TYPES


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)


def test_imported_text_files_can_be_used_as_job_input(tmp_path):
    call = dict.fromkeys(CALLER_TYPES, "7") | {"contig": "chr23", "tumor_name": "s"}
    files = {
        "calls/s.txt": ["banner", "\t".join(call), "\t".join(call.values())],
        "maf/s.maf": ["Chromosome\tStart_position\tTumor_Sample_Barcode", "X\t7\ts"],
        "dbs/esp_all.vcf": ["#CHROM", "X\t7\t.\t7\t7\t.\t.\tMAF=1,2,3"],
    }
    for name, lines in files.items():
        (tmp_path / name).parent.mkdir()
        (tmp_path / name).write_text("\n".join(lines))

    def run_cli(command: str) -> None:
        cli.main([arg.replace("@", f"{tmp_path}/") for arg in command.split()])

    run_cli(
        "import_cohort --out-dir @data --calls @calls --curated @maf --databases @dbs"
    )
    run_cli("preprocess_cohort --data @data --out-dir @out --save @labelled")
    run_cli("join_population_af --data @data --save @sites")
    (labelled,), (site,) = (
        pq.read_table(tmp_path / n).to_pylist() for n in ("labelled", "sites")
    )
    assert (labelled["chrom"], labelled["is_real_keep"], site["esp_af"]) == (
        "X",
        1,
        3.0,
    )


def test_settings_are_parsed_from_options_and_validated(capsys):
    with pytest.raises(SystemExit):
        cli.main(
            "build_and_train --data anywhere --n-train-samples 7 --max-depth 4".split()
        )
    assert "5 folds do not divide 7 training samples" in capsys.readouterr().err


def test_every_job_is_listed_in_help_and_has_docstring():
    help_text = cli.build_parser().format_help()
    assert all(
        name in help_text and job.__doc__ for name, job in cli.discover_jobs().items()
    )
