"""Staging control tables: the landing folder and processing rules for each object."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from quayside.functions.payloads import Replacements
from quayside.session import run_concurrently

# The product family's full-refresh feed, the object name on its records, and the tables it refreshes.
FAMILY_FEED = "PRODUCT_BC"
FAMILY_OBJECT = "PRODUCT"
FAMILY_TABLES = ("PRODUCT_CLASSIFICATION_V", "MAST", "STPO")

# The object whose records also go to the change feed.
CHANGE_FEED_OBJECT = "ORDER"

# The object whose files are loaded even if they were delivered before.
RELOADED_OBJECT = "ORDER"


class UnknownObjectError(ValueError):
    """Raised when the requested object is not in the control table."""


@dataclass(frozen=True)
class Feed:
    """One row of the control table: a landing folder and the rules for its records."""

    name: str
    folder: str
    separator: str
    fifo: bool = False

    @property
    def refreshes_family(self) -> bool:
        return self.name.upper() == FAMILY_FEED

    @property
    def object_name(self) -> str:
        """The object name on this feed's records."""
        return FAMILY_OBJECT if self.refreshes_family else self.name.upper()


@dataclass(frozen=True)
class ObjectConfig:
    """Feed definitions and per-object text replacement rules."""

    feeds: tuple[Feed, ...]
    replacements: Mapping[str, Replacements] = field(default_factory=dict)

    @classmethod
    def read(
        cls, object_params: DataFrame, text_replacements: DataFrame | None = None
    ) -> ObjectConfig:
        if text_replacements is None:
            return cls(read_feeds(object_params))
        readers = [
            lambda: read_feeds(object_params),
            lambda: read_replacements(text_replacements),
        ]
        return cls(*run_concurrently(object_params.sparkSession, readers))

    @property
    def names(self) -> list[str]:
        """The distinct object names across all feeds, sorted."""
        return sorted({feed.object_name for feed in self.feeds})

    def choose(self, names: Iterable[str] | None = None) -> ObjectConfig:
        """Select feeds by case-insensitive name. Defaults to all but the family refresh, which runs only on request."""
        if names is None:
            return ObjectConfig(
                tuple(feed for feed in self.feeds if not feed.refreshes_family),
                self.replacements,
            )
        feeds_by_name = {feed.name.upper(): feed for feed in self.feeds}
        requested = list(dict.fromkeys((name or "").upper() for name in names))
        unknown = [name for name in requested if name not in feeds_by_name]
        if unknown or not requested:
            raise UnknownObjectError(
                f"unknown objects {unknown}; name one or more of {sorted(feeds_by_name)}"
            )
        return ObjectConfig(
            tuple(feeds_by_name[name] for name in requested), self.replacements
        )


def read_feeds(object_params: DataFrame) -> tuple[Feed, ...]:
    rows = object_params.collect()
    feeds = (
        Feed(
            r.object_name,
            r.current_path,
            r.separator,
            r.operating_mode.upper() == "FIFO",
        )
        for r in rows
    )
    return tuple(sorted(feeds, key=lambda feed: feed.name))


def read_replacements(text_replacements: DataFrame) -> dict[str, Replacements]:
    """Read each object's rules in `rule_id` order, skipping a null or empty `src`. A null `tgt` removes the match."""
    valid_rules = text_replacements.filter("object_name IS NOT NULL AND src <> ''")
    rules_by_object: dict[str, list[tuple[str, str]]] = {}
    for rule in sorted(valid_rules.collect(), key=lambda row: row.rule_id):
        rules_by_object.setdefault(rule.object_name, []).append(
            (rule.src, rule.tgt or "")
        )
    return rules_by_object
