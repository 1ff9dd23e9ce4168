from __future__ import annotations

from pathlib import Path

import pytest

from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    make_edge_case_documents,
    write_table,
)


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = tmp_path_factory.mktemp("odd_corpus")
    write_table(folder, "documents", make_edge_case_documents(), DOCUMENTS_SCHEMA)
    labels = [(n, 1, 0) for n in range(12, 40)] + [
        (12, 1, 0),
        (None, 1, 0),
        (6, 0, None),
        (7, None, 0),
        (999, 1, 0),
    ]
    write_table(folder, "labels", labels, LABELS_SCHEMA)
    return str(folder)


@pytest.fixture(scope="session")
def sample_dir(test_data: Path) -> str:
    return str(test_data / "sf0.001")
