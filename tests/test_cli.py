"""Tests for settings files and the CLI."""

import json
import logging

import pytest

from docferry.cli import main
from docferry.plans.jobs import SETTINGS_DIR
from docferry.plans.settings import SettingsError, read_settings

SETTINGS = """
[source]
format = "export"
path = "${folder}/users.jsonl"

[mapping]
mode = "export_flat"
renames = { _id = "id", age = "age" }
types = { age = "int" }

[ledger]
path = "${folder}/ledger"

[load]
name = "shop.users"
mode = "replace"
order_by = "line_no"
buckets = 2

[target]
path = "${folder}/target"
table = "users"
"""


@pytest.fixture
def settings_file(tmp_path):
    def write_settings(text: str) -> str:
        (tmp_path / "load.toml").write_text(text)
        return str(tmp_path / "load.toml")

    return write_settings


@pytest.mark.parametrize(
    ("right", "wrong", "complaint"),
    [
        ("order_by", "orderby", "takes the keys"),
        ("export_flat", "wide", "mapping mode must be one of"),
        ('"replace"', '"merge"', "not a valid WriteMode"),
        ("${folder}", "${typo}", "No value was given"),
        ('format = "export"', """stages = '[{"$limit": 1}]'""", "Unsupported stage"),
        (
            "[ledger]",
            "[constants]\nnames = 'a,b'\nvalues = '1'\n[ledger]",
            "cannot take",
        ),
        ("buckets = 2", 'truncate = "no"', "load.truncate must be of type bool"),
        ("buckets = 2", 'key = "id"', "load.key must be of type Sequence"),
        ("buckets = 2", 'resume = "last"', "resume takes"),
        ("[ledger]", "[journal]", "Unknown sections"),
    ],
)
def test_invalid_settings_are_rejected(settings_file, right, wrong, complaint):
    with pytest.raises(SettingsError, match=complaint):
        read_settings(settings_file(SETTINGS.replace(right, wrong)), {"folder": "f"})


@pytest.mark.parametrize(
    ("switches", "validates"),
    [("", True), ("validate = false", False), ("[validation]\nenabled = false", False)],
)
def test_validation_requires_both_flags_enabled(settings_file, switches, validates):
    settings = read_settings(settings_file(SETTINGS + switches), {"folder": "f"})
    assert settings.plan.validate is validates


def test_variable_substitution_supports_integers_and_booleans(settings_file):
    text = SETTINGS.replace("buckets = 2", 'resume = "${run}"\ntruncate = "${empty}"')
    plan = read_settings(
        settings_file(text), {"folder": "f", "run": "17", "empty": "false"}
    ).plan
    assert (plan.resume, plan.truncate) == (17, False)


def test_password_is_read_from_environment_and_hidden_from_repr(
    settings_file, monkeypatch
):
    # Dummy password for this test.
    monkeypatch.setenv("SHOP_PASSWORD", "not-a-real-password")
    database_section = """
        [target.database]
        url = "jdbc:postgresql://{host}/shop"
        hosts = "a, b"
        options = { password = "${env:SHOP_PASSWORD}" }"""
    settings = read_settings(
        settings_file(SETTINGS + database_section), {"folder": "f"}
    )
    assert settings.target.database.options == {"password": "not-a-real-password"}
    assert "not-a-real-password" not in repr(settings)


def test_all_bundled_settings_are_valid():
    paths = list(SETTINGS_DIR.glob("*.toml"))
    variables = {"data_dir": "d", "work_dir": "w", "url": "jdbc:any", "hosts": "a,b"}
    variables |= {"isolation": "SERIALIZABLE", "batch_size": "10", "buckets": "4"}
    assert paths and all(read_settings(path, variables) for path in paths)
