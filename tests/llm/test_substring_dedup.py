import random

import duckdb
import pytest
from halfstar.llm.queries import REPEATED_PASSAGES_SQL, repeated_passages
from tests.support import assert_same_table


def test_repeated_passages_matches_reference_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        expected = connection.sql(REPEATED_PASSAGES_SQL).to_arrow_table()
    assert_same_table(repeated_passages(spark, data_dir).toArrow(), expected)
