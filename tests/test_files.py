import csv
import random
from collections import Counter

import pytest

from tests.brute_force import parse_csv_records, read_valid_records
from tests.helpers import assert_rows, table, collect_tuples
from tonemill.queries import files
from tonemill.sources.tables import read_table


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_valid_records_preserve_all_characters(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_rows(files.read_labeled_csv(spark, data_dir), read_valid_records(data_dir))


def test_validate_csv_files(spark, odd_dir):
    expected = []
    for file in table(odd_dir, "csv_files"):
        records = list(parse_csv_records(file["file_bytes"]))
        error_counts = Counter(error for error, _ in records)
        valid_records = [fields for error, fields in records if error is None]
        expected.append(
            (
                *(
                    file["file_id"],
                    len(records),
                    len(valid_records),
                    error_counts["bad_shape"],
                    error_counts["bad_number"],
                ),
                sum(fields[5] is None for fields in valid_records),
                sum(fields[0] is None for fields in valid_records),
                sum(fields[0] not in (None, 0, 4) for fields in valid_records),
            )
        )
    assert_rows(files.validate_csv_files(spark, odd_dir), expected)


def test_smoke_export_contains_first_records_in_file_order(spark, odd_dir):
    records = read_valid_records(odd_dir)
    assert len(records) > 1000
    expected = [
        (idx, *record[1:], len(records)) for idx, record in enumerate(records[:1000])
    ]
    assert_rows(files.csv_smoke_export(spark, odd_dir), expected)
