"""A commit log of completed steps, one small file each, with summary files for fast loading.

    <page>/<number>.<step>.<attempt>.json   a step and its details; page 0 is the folder itself
    summaries/<pages>.entries, .details     entries and details for a range of full pages

Summary n covers the last k of the first n pages, where k is the largest power of two that divides
n. A journal of n pages is therefore read from about log2(n) summaries plus the final partial page.
"""

import json
from bisect import bisect_left
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from playlog.sources import filesystem

PAGE_ENTRIES = 64


class Entry(NamedTuple):
    """The journal record of a completed step."""

    number: int
    step: str
    attempt: str

    @property
    def file_name(self) -> str:
        return f"{self.number:09d}.{self.step}.{self.attempt}.json"


class Journal:
    """A snapshot of a folder's entries at open time, plus those appended through this instance."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self.folder = spark, folder
        self._details: dict[int, dict[str, Any]] = {}
        self._summarised = self._count_summaries()
        self.entries = [
            Entry(*fields)
            for num_pages in _get_covering_summaries(self._summarised)
            for fields in self._read(f"summaries/{num_pages}.entries")
        ]
        while len(self.entries) < len(extended_entries := self._with_next_page()):
            self.entries = extended_entries

    def details(self, entry: Entry) -> dict[str, Any]:
        """Return the details recorded for an entry, caching them on first read."""
        if entry.number in self._details:
            return self._details[entry.number]
        for num_pages in _get_covering_summaries(self._summarised):
            if entry.number <= num_pages * PAGE_ENTRIES:
                self._details.update(self._read(f"summaries/{num_pages}.details"))
                return self._details[entry.number]
        entry_details = self._read(f"{_get_page_prefix(entry.number)}{entry.file_name}")
        return self._details.setdefault(entry.number, entry_details)

    def add(self, entry: Entry, details: dict[str, Any]) -> None:
        """Append an entry, raising `RuntimeError` if another writer has committed its number."""
        page = _get_page_prefix(entry.number)
        if self._names(page, f"{entry.number:09d}.*.json"):
            raise RuntimeError(
                f"another writer has changed {self.folder} since it was opened"
            )
        while self._summarised < len(self.entries) // PAGE_ENTRIES:
            self._summarise(self._summarised + 1)
        self._write(f"{page}{entry.file_name}", details)
        self.entries.append(entry)

    def _count_summaries(self) -> int:
        def is_summary_missing(num_pages: int) -> bool:
            return not filesystem.exists(
                self._spark, f"{self.folder}/summaries/{num_pages}.entries"
            )

        upper_bound = 1
        while not is_summary_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_summary_missing)

    def _with_next_page(self) -> list[Entry]:
        name_parts = (
            name.split(".")
            for name in self._names(_get_page_prefix(len(self.entries) + 1), "*.json")
        )
        page_entries = (
            Entry(int(number), step, attempt) for number, step, attempt, _ in name_parts
        )
        return self.entries + [
            entry for entry in page_entries if entry.number > len(self.entries)
        ]

    def _summarise(self, num_pages: int) -> None:
        covered_entries = self.entries[
            (num_pages & (num_pages - 1)) * PAGE_ENTRIES : num_pages * PAGE_ENTRIES
        ]
        if not filesystem.exists(
            self._spark, f"{self.folder}/summaries/{num_pages}.details"
        ):
            details = [(entry.number, self.details(entry)) for entry in covered_entries]
            self._write(f"summaries/{num_pages}.details", details)
        self._write(f"summaries/{num_pages}.entries", covered_entries)
        self._summarised = num_pages

    def _names(self, page: str, pattern: str) -> list[str]:
        return filesystem.list_names(self._spark, self.folder, page + pattern)

    def _read(self, name: str) -> Any:
        return json.loads(filesystem.read_bytes(self._spark, f"{self.folder}/{name}"))

    def _write(self, name: str, content: Any) -> None:
        filesystem.write_text(self._spark, f"{self.folder}/{name}", json.dumps(content))


def _get_page_prefix(number: int) -> str:
    page = (number - 1) // PAGE_ENTRIES
    return f"{page}/" if page else ""


def _get_covering_summaries(num_pages: int) -> list[int]:
    """Return the numbers of the summaries that cover the first `num_pages` pages, oldest first."""
    return (
        [*_get_covering_summaries(num_pages & (num_pages - 1)), num_pages]
        if num_pages
        else []
    )
