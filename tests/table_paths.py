"""Where the tests find their input tables: TEST_DATA_DIR holds sf0.001, sf0.01, sf0.1 and odd."""

from __future__ import annotations

import os


def table_dir(name: str) -> str:
    """Folder of one table set: 'sf0.001', 'sf0.01', 'sf0.1' or 'odd'."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
