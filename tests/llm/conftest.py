"""Shared dataset fixtures for the corpus operator tests."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests.helpers import create_dataframe
from tests.llm.corpus import documents, generate_document_rows

# Synthetic URLs covering edge cases in the URL rules.
EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "://net/",
    "http://net",
    "http://a.net?x=/",
    "HTTP://WWW.Example.NET/en/Page?q#f",
    "http://example.net/EN/",
    "http://example.net/en",
    "http://badexample.net/en/",
    "http://planet/",
    "http://a.net:8080/",
    "http://a.com/x.net/",
    "http://a.com?to=http://b.net/",
    "http://example.com/de/\n",
    "http://ÉCOLE.org/fr/é#/",
    "http://casino.org/fr/",
    "http://www.casino.org/en/",
    "http://roads-end.org/casino/",
    "http://m.ads-here.org",
    "http://files.org/a/b.zip?mirror=1",
]


@pytest.fixture(scope="session")
def tangled(spark, tmp_path_factory):
    """A directory containing synthetic ``documents`` and ``pages`` tables."""
    corpus_dir = tmp_path_factory.mktemp("tangled")
    pages = create_dataframe(
        spark, "page_id long, url string", list(enumerate(EDGE_CASE_URLS))
    )
    pq.write_table(
        documents(spark, generate_document_rows()).toArrow(),
        corpus_dir / "documents.parquet",
    )
    pq.write_table(pages.toArrow(), corpus_dir / "pages.parquet")
    return corpus_dir


@pytest.fixture(params=["made up", "supplied"])
def corpus(request):
    """The corpus directory, parametrized over the synthetic and smallest supplied datasets."""
    if request.param == "made up":
        return request.getfixturevalue("tangled")
    return request.getfixturevalue("data_dir") / "sf0.001"


@pytest.fixture
def texts(corpus) -> dict[int, str | None]:
    """The texts in ``corpus``, keyed by document ID."""
    columns = pq.read_table(corpus / "documents.parquet").to_pydict()
    return dict(zip(columns["doc_id"], columns["text"]))
