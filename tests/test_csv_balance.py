"""Tests that CSV files are read without a shuffle when they already yield balanced partitions."""

from plumbline.sources.csv_files import read_csv
from tests.compare import assert_rows, measure_rows_shuffled


def test_reads_small_files_without_shuffle(spark, tmp_path):
    for number in range(4):
        (tmp_path / f"{number}.csv").write_text(f'number,text\n{number},"a\nb"\n')
    df = read_csv(spark, str(tmp_path), {"number": "int", "text": "string"})
    assert measure_rows_shuffled(spark, df.collect) == 0
    assert_rows(df, [(number, "a\nb") for number in range(4)])
