"""Deployment settings: table names, folders, labels, the publishing target and two business rules."""

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Self

from tillhouse.plans.tables import DATABASES, LOAD_ORDER
from tillhouse.sources.schemas import TableSpec
from tillhouse.sources.serving import CatalogPublisher, ConnectorPublisher, Publisher


@dataclass(frozen=True)
class Settings:
    """Overrides for the defaults in :mod:`tillhouse.plans.tables`.

    ``databases`` is keyed by layer. ``names``, ``folders``, ``labels`` and ``inherited`` are keyed by a table's
    default name. ``inherited`` points to legacy data that seeds a table and is read with the Spark data source
    ``inherited_format``. The warehouse's own files use ``storage_format``.
    ``changed_only`` creates dimension versions only for new or changed members, instead of for every loaded member.
    ``documented_segments`` scores customers with :data:`tillhouse.plans.rfm.DOCUMENTED_SCORING`.
    """

    databases: Mapping[str, str] = field(default_factory=dict)
    names: Mapping[str, str] = field(default_factory=dict)
    folders: Mapping[str, str] = field(default_factory=dict)
    labels: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    inherited: Mapping[str, str] = field(default_factory=dict)
    inherited_format: str = "parquet"
    storage_format: str = "parquet"
    csv_options: Mapping[str, str] = field(default_factory=dict)
    publisher: Publisher = field(default_factory=CatalogPublisher)
    changed_only: bool = False
    documented_segments: bool = False

    def __post_init__(self) -> None:
        unknown = {*self.names, *self.folders, *self.labels, *self.inherited} - {
            spec.name for spec in LOAD_ORDER
        }
        unknown |= self.databases.keys() - DATABASES.keys()
        if unknown:
            raise ValueError(
                f"The settings name unknown tables or layers: {sorted(unknown)}."
            )

    @classmethod
    def from_toml(cls, text: str) -> Self:
        """Parse settings from TOML. A ``[connector]`` table configures a :class:`ConnectorPublisher`."""
        config = tomllib.loads(text)
        if "connector" in config:
            config["publisher"] = ConnectorPublisher(**config.pop("connector"))
        return cls(**config)

    def folder_of(self, spec: TableSpec) -> str:
        """Return the table's folder, relative to the warehouse root."""
        layer = spec.labels.get("layer", spec.name)
        return self.folders.get(
            spec.name, layer if layer == spec.name else f"{layer}/{spec.name}"
        )

    def database_of(self, spec: TableSpec) -> str:
        """Return the database the table is published to."""
        return {**DATABASES, **self.databases}[spec.labels["layer"]]

    def name_of(self, spec: TableSpec) -> str:
        """Return the table's published name."""
        return self.names.get(spec.name, spec.name)

    def labels_of(self, spec: TableSpec) -> dict[str, str]:
        """Return the table's default labels merged with the configured overrides."""
        return {**spec.labels, **self.labels.get(spec.name, {})}
