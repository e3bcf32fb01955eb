"""Fault injection helpers that simulate a crash at a chosen step or corrupt a job's files."""

from pathlib import Path

import pytest


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


def crash_once_after(
    monkeypatch: pytest.MonkeyPatch, target: object, attr_name: str
) -> None:
    """Patch `attr_name` on `target` so its next call completes and then raises `SimulatedCrash`."""
    original = getattr(target, attr_name)

    def call_then_crash(*args, **kwargs):
        monkeypatch.setattr(target, attr_name, original)
        original(*args, **kwargs)
        raise SimulatedCrash(attr_name)

    monkeypatch.setattr(target, attr_name, call_then_crash)


def corrupt_parquet_pages(path: Path) -> None:
    """Overwrite a Parquet file's pages with 0xFF, keeping the footer, and delete its checksum file."""
    content = path.read_bytes()
    footer_offset = len(content) - 8 - int.from_bytes(content[-8:-4], "little")
    path.write_bytes(
        content[:4] + b"\xff" * (footer_offset - 4) + content[footer_offset:]
    )
    path.with_name(f".{path.name}.crc").unlink(missing_ok=True)
