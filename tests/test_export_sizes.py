"""Test that whole-file, line-based and part-file reads of an export agree. Data is synthetic."""

import pytest

from gridtide.operators.columns import MissingColumnsError
from gridtide.plans import exports
from gridtide.plans.exports.inspection import REQUIRED_HEADERS
from gridtide.plans.incremental import merge_overlapping_exports
from gridtide.session import run_concurrently
from tests.support import assert_same_rows, to_pandas, values

JOBS = [
    exports.mean_price_by_unit,
    exports.border_flows_from_files,
    exports.export_header_catalog,
    exports.infer_export_schemas,
    exports.required_columns_check,
    exports.export_folder_status,
    exports.load_raw_readings,
    exports.load_decimal_comma_files,
    merge_overlapping_exports,
]
PRICE_CSV_LINES = [
    "Start date;France [€/MWh]",
    "Jan 1, 2024;1,000.5",
    "soon;2",
    "Jan 2, 2024;-",
]
FILES = {
    "Day-ahead_prices.csv": PRICE_CSV_LINES,
    "physical_flows.csv": [
        ",".join(["Start date", *REQUIRED_HEADERS["physical_flows"]]),
        *(f'2024-01-0{day},1,-2,"3,000",-4,5.5,{day}' for day in range(1, 5)),
    ],
    "Actual_generation.csv": ["Start date,Wind [MWh]"],
    "padded.csv": ["\N{BYTE ORDER MARK}\r\nStart date;Load [MWh]", "Jan 1, 2024;7"],
    "wide.csv": ["Start date,Load", "1,2", "1,2", "1,2,3"],
    "notes.txt": ["not an export; ignored"],
}


def write_files(root, in_parts):
    """Write the files to paths that determine their IDs. Parts have a header and up to two rows."""
    for file_id, (name, (header, *lines)) in enumerate(FILES.items()):
        path = root / "1" / str(file_id) / f"refined_{name}"
        path.parent.mkdir(parents=True)
        if in_parts and name.endswith(".csv"):
            path.mkdir()
            for i in (0, 2):
                (path / f"part-{i}.txt").write_text(
                    "\n".join([header, *lines[i : i + 2]])
                )
        else:
            path.write_text("\n".join([header, *lines]))
    return str(root)


def test_results_are_independent_of_size_limit_and_part_files(
    spark, tmp_path, file_limit
):
    def run_jobs(source):
        return run_concurrently(spark, lambda job: to_pandas(job(spark, source)), JOBS)

    whole_file_dir = write_files(tmp_path / "single", in_parts=False)
    whole_file_results = run_jobs(whole_file_dir)
    part_file_results = run_jobs(write_files(tmp_path / "parts", in_parts=True))
    file_limit(10)
    for expected, *actuals in zip(
        whole_file_results, part_file_results, run_jobs(whole_file_dir)
    ):
        assert len(expected)
        for actual in actuals:
            assert_same_rows(actual, expected)
