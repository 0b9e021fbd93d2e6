"""Fault injection: fail a job after a table's new files are written but before they are committed."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from tallygrid.sources.stored_table import StoredTable


@contextmanager
def fail_before_commit(table: StoredTable) -> Iterator[None]:
    with patch.object(table._files, "rename", side_effect=OSError("power cut")):
        with pytest.raises(Exception, match="power cut"):
            yield
