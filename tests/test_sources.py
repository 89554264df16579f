import os

from pyspark.sql import types as T

from tessera.plans import census
from tessera.sources.tables import CENSUS, read_table


def write_export(df, path):
    """A CSV export of ``df`` with a header line in each file."""
    df.write.csv(path, header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)


def test_census_from_csv(spark, small, tmp_path):
    df = read_table(spark, small, "census_records")
    out = str(tmp_path / "export")
    write_export(df.repartition(3), out)
    back = census.census_from_csv(spark, out)
    assert back.schema == CENSUS
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
    cleaned, want = census.census_clean_from_csv(spark, out), census.census_clean(spark, small)
    assert cleaned.schema == want.schema and cleaned.exceptAll(want).count() == want.exceptAll(cleaned).count() == 0
