"""Business settings. See ``defaults.toml`` for default values and descriptions."""

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from importlib import resources
from pathlib import Path


@dataclass(frozen=True)
class MileageConfig:
    assumed: int
    lowest: int
    highest: int
    zero_fill: int
    jitter: float

    def __post_init__(self):
        rates = (self.lowest, self.assumed, self.highest, self.zero_fill)
        if not all(isinstance(rate, int) and rate >= 0 for rate in rates):
            raise ValueError("daily mileages must be whole kilometres, not negative")
        if not self.lowest <= self.assumed <= self.highest:
            raise ValueError(
                "the assumed mileage must lie between the lowest and the highest"
            )


@dataclass(frozen=True)
class MatchingConfig:
    plate: float
    part: float
    complaint: float
    closest_words: bool
    strict_complaints: bool
    split_sentences: bool

    def __post_init__(self):
        if not all(
            0.5 < threshold <= 1
            for threshold in (self.plate, self.part, self.complaint)
        ):
            raise ValueError("similarity thresholds must be above 0.5 and at most 1")


@dataclass(frozen=True)
class CustomerConfig:
    partner_type: str
    partner_name: str
    direct_type: str
    partner_plate_prefix: str
    partner_model: str
    categories: Sequence[str]
    stand_in_names: Mapping[str, str]
    default_name: str


@dataclass(frozen=True)
class SiteConfig:
    partner_hub: str
    own: Sequence[str]


@dataclass(frozen=True)
class ServiceConfig:
    default_type: str
    outsourced_type: str
    outsourced_mechanic: str
    default_mechanic: str
    default_mechanic_id: str
    synonyms: Mapping[str, str]


@dataclass(frozen=True)
class SparePartsConfig:
    ignore_marker: str
    set_sizes: Mapping[str, int]
    tire_pattern: str
    unbilled_skus: Sequence[str]


@dataclass(frozen=True)
class LedgerConfig:
    test_plates: Sequence[str]
    service_item_prefix: str
    preferred_order_prefix: str


@dataclass(frozen=True)
class Quota:
    """Number of units of the named spare parts that a service package covers, per year or per lifetime."""

    partner: bool
    names: Sequence[str]
    units: int
    yearly: bool


@dataclass(frozen=True)
class CoverageConfig:
    insured: Sequence[str]
    quotas: Sequence[Quota]


@dataclass(frozen=True)
class FormConfig:
    """Column mapping from one intake form to the common schema, and filters for its submissions."""

    cells: Mapping[str, Sequence[str]]
    spares: Sequence[str] = ()
    constants: Mapping[str, str] = field(default_factory=dict)
    must_contain: Mapping[str, str] = field(default_factory=dict)
    required: Sequence[str] = ()
    month_first: bool = False
    due_on_completion: bool = False


@dataclass(frozen=True)
class Settings:
    mileage: MileageConfig
    matching: MatchingConfig
    customers: CustomerConfig
    sites: SiteConfig
    service: ServiceConfig
    spares: SparePartsConfig
    ledger: LedgerConfig
    coverage: CoverageConfig
    headings: Mapping[str, Mapping[str, Sequence[str]]]
    forms: Mapping[str, FormConfig]


def load_settings(path: str | Path | None = None, **overrides: Mapping) -> Settings:
    """Load the defaults, then apply an optional TOML file, then overrides such as ``mileage={"jitter": 0}``."""
    config = tomllib.loads(
        resources.files(__package__).joinpath("defaults.toml").read_text("utf-8")
    )
    if path is not None:
        config = _merge_config(config, tomllib.loads(Path(path).read_text("utf-8")))
    config = _merge_config(config, overrides)
    coverage = config.pop("coverage")
    settings = Settings(
        mileage=MileageConfig(**config.pop("mileage")),
        matching=MatchingConfig(**config.pop("matching")),
        customers=CustomerConfig(**config.pop("customers")),
        sites=SiteConfig(**config.pop("sites")),
        service=ServiceConfig(**config.pop("service")),
        spares=SparePartsConfig(**config.pop("spares")),
        ledger=LedgerConfig(**config.pop("ledger")),
        coverage=CoverageConfig(
            **coverage | {"quotas": [Quota(**quota) for quota in coverage["quotas"]]}
        ),
        headings=config.pop("headings"),
        forms={
            source: FormConfig(**form) for source, form in config.pop("forms").items()
        },
    )
    if config:
        raise ValueError(f"unknown settings: {', '.join(sorted(config))}")
    return settings


def _merge_config(base: Mapping, overrides: Mapping) -> dict:
    merged = dict(base)
    for key, value in overrides.items():
        is_nested = isinstance(value, Mapping) and isinstance(base.get(key), Mapping)
        merged[key] = _merge_config(base[key], value) if is_nested else value
    return merged


DEFAULT_SETTINGS = load_settings()
