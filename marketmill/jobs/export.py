"""Run analyst queries and export results as CSV files with a header."""

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from marketmill.errors import InvalidRequestError
from marketmill.sources.csv import write_csv
from marketmill.sources.scratch import checkpointed


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a CSV directory and return it checkpointed, so it keeps its types and is not recomputed."""
    checkpointed_df = checkpointed(df)
    write_csv(checkpointed_df, path)
    return checkpointed_df


def run_analyst_query(
    spark: SparkSession, statement: str, parameters: Mapping[str, object] | None = None
) -> DataFrame:
    """Run an analyst's SQL query. ``:name`` markers are bound as parameters, never interpolated as text.

    Spark executes statements such as DROP or INSERT eagerly, so the statement is first validated with DESCRIBE
    QUERY, which only accepts a single query. This guards against mistakes and is not access control.
    """
    bind_params = dict(parameters or {})
    try:
        spark.sql(f"DESCRIBE QUERY (\n{statement.rstrip().rstrip(';')}\n)", bind_params)
    except AnalysisException as error:
        raise InvalidRequestError(f"not a single valid query: {error}") from error
    return spark.sql(statement, bind_params)
