from __future__ import annotations

import pytest

from ebbtide.llm import blocks
from ebbtide.operators import frames


@pytest.fixture
def large_tables(monkeypatch, many_partitions):
    """Treat every table as too large to broadcast."""
    monkeypatch.setattr(frames, "BROADCAST_BYTES", -1)


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request):
    if request.param == "salted":
        request.getfixturevalue("large_tables")


@pytest.fixture(params=["direct", "relayed"])
def either_route(request, monkeypatch):
    """Run with both direct and relayed block-to-bucket routing, forcing the latter with a low fan-out limit."""
    if request.param == "relayed":
        monkeypatch.setattr(blocks, "MAX_FAN_OUT", 3)
