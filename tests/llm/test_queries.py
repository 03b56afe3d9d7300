"""Compare the corpus queries with their reference SQL on the supplied tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pytest

from scoreloom.llm import queries
from tests.comparison import assert_same_rows

SQL_BY_QUERY = {
    queries.quality_rules: queries.QUALITY_MEASUREMENTS_SQL,
    queries.jaccard_components: queries.JACCARD_COMPONENTS_SQL,
    queries.license_scan: queries.BASE_PHRASES_SQL,
    queries.nearest_vectors: queries.NEAREST_VECTORS_SQL,
    queries.warc_captures: queries.REVISITS_SQL,
    queries.language_model_scores: queries.UNIGRAM_SCORES_SQL,
    queries.url_verdicts: queries.URL_RULES_SQL,
    queries.source_mix: queries.SOURCE_TARGETS_SQL,
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir) -> Path:
    """Return the directory of the standard dataset or its variant with nulls."""
    dataset_dir = Path(data_dir).with_name(request.param)
    if not dataset_dir.exists():
        pytest.skip(f"there are no tables in {dataset_dir}")
    return dataset_dir


@pytest.fixture(scope="module")
def results(spark, folder) -> dict:
    """Run the queries concurrently, since they mostly wait on small Spark jobs."""
    with ThreadPoolExecutor(4) as pool:
        return {
            query: pool.submit(lambda query=query: query(spark, str(folder)).toArrow())
            for query in SQL_BY_QUERY
        }


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(results, folder, query):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "pages"):
            connection.read_parquet(str(folder / f"{name}.parquet")).create_view(name)
        expected = connection.sql(SQL_BY_QUERY[query]).to_arrow_table()
    assert expected.num_rows
    assert_same_rows(results[query].result().select(expected.column_names), expected)
