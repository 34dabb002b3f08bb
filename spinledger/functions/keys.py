"""Column expressions for message, aggregation and store keys, and for target names."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

TOPIC_PLACEHOLDER = "${topic}"

_WILDCARD = re.compile(r"(\*|\?|\[[^\]]+\])")


def player_game_key() -> Column:
    """Build the composite key `<player_id>_<game_code>`, or null if either part is null."""
    return F.concat(F.col("player_id").cast("string"), F.lit("_"), "game_code")


def player_of_key(key: Column | str) -> Column:
    """Extract the player ID from a player-game key."""
    return F.substring_index(key, "_", 1).try_cast("bigint")


def game_of_key(key: Column | str) -> Column:
    """Extract the game code from a player-game key.

    Game codes contain `_`, so only the first underscore is the delimiter.
    """
    return F.substr(key, F.instr(key, "_") + 1)


def prefixed_key(keyspace: str, name: Column | str) -> Column:
    """Build the store key `<keyspace>:<name>`."""
    return F.concat(F.lit(f"{keyspace}:"), name)


def extract_keyspace(key: Column | str) -> Column:
    """Return the prefix before a store key's last colon, or an empty string if it has no colon."""
    return F.regexp_extract(key, r"(?s)\A(.*):", 1)


def matches_pattern(key: Column, pattern: str) -> Column:
    """Check whether the entire key matches a glob pattern with the wildcards `*`, `?` and `[abc]`.

    The literal prefix is a separate predicate so that it can be pushed down to the file scan.
    """
    prefix, *rest = _WILDCARD.split(pattern)
    if not rest:
        return key == prefix
    if rest == ["*", ""]:
        return key.startswith(prefix)
    regex = "".join(_wildcard_to_regex(part) for part in (prefix, *rest))
    return key.startswith(prefix) & key.rlike(rf"(?s)\A{regex}\z")


def _wildcard_to_regex(part: str) -> str:
    if not _WILDCARD.fullmatch(part):
        return re.escape(part)
    return {"*": ".*", "?": "."}.get(part) or f"[{re.escape(part[1:-1])}]"


def target_name(name_format: str) -> Column:
    """Substitute the record's topic into a name template such as `archive_${topic}`."""
    return F.replace(F.lit(name_format), F.lit(TOPIC_PLACEHOLDER), F.col("topic"))
