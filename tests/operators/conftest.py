import pytest

from replaylake.operators import folds


@pytest.fixture
def segments_walked(monkeypatch) -> list[int]:
    """Record the number of segments processed in each pass that resolves a fold's segment boundary states."""
    segment_counts = []
    original_closings = folds._SegmentedFold.closings
    monkeypatch.setattr(
        folds._SegmentedFold,
        "closings",
        lambda fold, pending: segment_counts.append(len(pending))
        or original_closings(fold, pending),
    )
    return segment_counts
