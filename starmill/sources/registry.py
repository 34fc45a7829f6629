"""Registry mapping the source name in a file name to its staging table and delimiter."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass

from starmill.schemas import SOURCES_BY_TABLE


@dataclass(frozen=True)
class Route:
    """Target table and CSV format for one source's files.

    Attributes:
        table: The staging table.
        delimiter: The field delimiter character.
        multiline: Whether a quoted value may contain a line break. Multiline files are not
            splittable, so each is read by a single task and should stay well below 1 GB.
    """

    table: str
    delimiter: str
    multiline: bool = False

    def __post_init__(self) -> None:
        if self.table not in SOURCES_BY_TABLE:
            raise ValueError(f"there is no staging table named {self.table!r}")
        if len(self.delimiter) != 1 or self.delimiter in '"\r\n':
            raise ValueError(f"{self.delimiter!r} can't be a delimiter")


Registry = Mapping[str, Route]

# Keys match the spelling that the upstream system uses in file names.
DEFAULT_REGISTRY: Registry = {
    "categories": Route("categories", "|"),
    "cities": Route("cities", ";"),
    "countries": Route("countries", ";"),
    "customers": Route("customers", ";"),
    "employes": Route("employee", ";"),
    "products": Route("products", ";"),
    "sales": Route("sales", ";"),
}


def parse_registry(registry_json: str | None) -> Registry:
    """Read JSON such as ``{"tills": {"table": "sales", "delimiter": ","}}``.

    An entry may also set ``multiline``; other keys are ignored. ``None`` gives the default.
    """
    if registry_json is None:
        return DEFAULT_REGISTRY
    return {
        name: Route(entry["table"], entry["delimiter"], entry.get("multiline", False))
        for name, entry in json.loads(registry_json).items()
    }
