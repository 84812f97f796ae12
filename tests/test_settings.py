from __future__ import annotations

from math import comb
from types import SimpleNamespace

import pytest
from hypothesis import given, strategies

from pairsieve.session import get_shared_dir
from pairsieve.settings import UNFILTERED, Settings, SettingsError, max_block_size_below


@given(strategies.integers(1, 10**30))
def test_max_block_size_is_largest_with_cardinality_below_bound(bound):
    size = max_block_size_below(bound)
    assert comb(size, 2) < bound <= comb(size + 1, 2)


@pytest.mark.parametrize(
    ("name", "value"),
    [
        ("k", 0),
        ("k", 1.5),
        ("k", True),
        ("cardinality_below", 0),
        ("arithmetic", "float"),
        ("neighborhood", ""),
    ],
)
def test_invalid_setting_is_named_in_error(name, value):
    with pytest.raises(SettingsError, match=f"^{name} must"):
        Settings(**{name: value})


def test_property_values_are_case_insensitive():
    assert Settings.from_properties(
        {"filtering": "TRUE", "cardinality.threshold": "007"}
    ) == Settings(k=7)
    assert (
        Settings.from_properties(
            {"filtering": "False", "cardinality.threshold": "2", "remark": "x"}
        )
        == UNFILTERED
    )


@pytest.mark.parametrize(
    "value",
    [None, "", "0", "-1", " 2", "2\n", "two", "1234567890", "\N{SUPERSCRIPT TWO}"],
)
def test_invalid_cardinality_threshold_is_named_in_error(value):
    with pytest.raises(SettingsError, match="cardinality.threshold"):
        Settings.from_properties({"filtering": "true", "cardinality.threshold": value})


def make_fake_session(
    master: str, conf: dict, checkpoint_dirs: list
) -> SimpleNamespace:
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_shared_dir_is_read_from_session_conf():
    checkpoint_dirs = []
    assert (
        get_shared_dir(
            make_fake_session(
                "yarn", {"spark.checkpoint.dir": "hdfs://a/b"}, checkpoint_dirs
            )
        )
        == "hdfs://a/b"
    )
    assert checkpoint_dirs == ["hdfs://a/b"]


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_never_falls_back_to_local_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_fake_session(master, {}, []))
