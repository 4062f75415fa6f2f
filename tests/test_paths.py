"""Jobs and the overwrite guard work on folders with a space in their name."""

import os
import shutil

import pytest

from pitwall.plans import flatten, standings


def test_folder_with_a_space(spark, sf, scratch):
    root = os.path.join(scratch, "landed tables")
    os.mkdir(root)
    for name in ("driver_standing_responses", "competition_responses"):
        shutil.copy(os.path.join(sf, f"{name}.parquet"), root)
    assert standings.team_points_share(spark, root).count() == standings.team_points_share(spark, sf).count() > 0
    with pytest.raises(ValueError):
        flatten.flatten_competitions(spark, root, root)
    assert len(os.listdir(root)) == 2
