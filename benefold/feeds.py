"""Schema definitions for the employee, plan and claim feeds."""

from collections.abc import Mapping
from dataclasses import dataclass

# Metadata columns added on delivery: the row's position in the feed and the sender's timestamp.
DELIVERY_TYPES = {"row_pos": "bigint", "updated_at": "timestamp_ntz"}

# Canonical values of `plan_type` and `claim_type`.
BENEFIT_TYPES = ("Medical", "Dental", "Vision", "Pharmacy")


@dataclass(frozen=True)
class Feed:
    """A feed's name and raw schema. Date columns arrive as strings."""

    name: str
    types: Mapping[str, str]
    date_columns: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.types.items()
        )

    @property
    def table(self) -> str:
        return f"{self.name}_raw"


EMPLOYEES = Feed(
    name="employees",
    types={
        "person_id": "bigint",
        "full_name": "string",
        "title": "string",
        "email": "string",
        "company_ein": "string",
        "start_date": "string",
        "notes": "string",
    },
    date_columns=("start_date",),
)

PLANS = Feed(
    name="plans",
    types={
        "company_ein": "string",
        "plan_type": "string",
        "carrier_name": "string",
        "start_date": "string",
        "end_date": "string",
    },
    date_columns=("start_date", "end_date"),
)

CLAIMS = Feed(
    name="claims",
    types={
        "claim_id": "bigint",
        "company_ein": "string",
        "service_date": "string",
        "amount": "decimal(18,2)",
        "claim_type": "string",
    },
    date_columns=("service_date",),
)

FEEDS = (EMPLOYEES, PLANS, CLAIMS)
