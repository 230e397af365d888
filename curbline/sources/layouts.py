"""CSV column layouts of the pickup files that companies deliver."""

from __future__ import annotations

from dataclasses import dataclass

from curbline.records import DELIVERY_SCHEMA

# Fields whose CSV header is not simply their name in upper case.
_HEADERS = {"pickup_date": "DATE", "pickup_time": "TIME", "pu_from": "PUFROM"}


def get_header_name(field: str) -> str:
    """Return the normalized CSV header name for a field."""
    return _HEADERS.get(field, field.upper())


@dataclass(frozen=True)
class Layout:
    """A CSV layout consisting of a pickup date, a pickup time and address fields."""

    name: str
    address_fields: tuple[str, ...]

    @property
    def fields(self) -> tuple[str, ...]:
        """The column names of all required fields."""
        return ("pickup_date", "pickup_time", *self.address_fields)

    @property
    def headers(self) -> list[str]:
        """The normalized CSV header names of all required fields."""
        return [get_header_name(field) for field in self.fields]

    @property
    def schema(self) -> str:
        """The DDL schema of this layout's raw table."""
        return ", ".join(
            [DELIVERY_SCHEMA, *[f"{field} string" for field in self.fields]]
        )

    @property
    def table(self) -> str:
        """The name of this layout's raw table in a data folder."""
        return f"pickups_{self.name}"


FIELDED = Layout("fielded", ("state", "pu_from", "address", "street"))
FREETEXT = Layout("freetext", ("pick_up_address",))
CITYSTATE = Layout("citystate", ("street_address", "city_state"))

# In priority order: a header that matches several layouts uses the first match.
LAYOUTS = (FIELDED, FREETEXT, CITYSTATE)
ALL_FIELDS = tuple(
    dict.fromkeys(field for layout in LAYOUTS for field in layout.fields)
)
