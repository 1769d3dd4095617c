"""Parse daily forecasts from provider response bodies and cache files."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wildclime.functions.json_text import (
    has_quotes_in_strings,
    object_members,
    parse_lenient,
    parse_strict,
    mask_string_elements,
    remove_quotes_in_strings,
)
from wildclime.functions.parsing import local_date
from wildclime.operators.survivors import keep_last
from wildclime.sources.documents import explode_document_entries, read_documents
from wildclime.vocabulary import (
    FORECAST_DAYS,
    PLACEHOLDER_HUMIDITY,
    PLACEHOLDER_WIND,
    WET_DAY_PRECIPITATION,
)

ITEM_SCHEMA = """struct<
    Date: string,
    EpochDate: bigint,
    Temperature: struct<Minimum: struct<Value: double>, Maximum: struct<Value: double>>,
    Day: struct<HasPrecipitation: boolean, Wind: struct<Speed: struct<Value: double>>>,
    Night: struct<HasPrecipitation: boolean>
>"""

ITEM_REJECT_REASONS = ("bad_date", "no_day", "bad_temperature")

_CACHE_KEY = r"(?s)\A(.*)_([+-]?[0-9]+)\z"


@dataclass(frozen=True)
class ForecastDefaults:
    """Default values for measurements that a forecast does not provide."""

    humidity: float = PLACEHOLDER_HUMIDITY
    wet_day_precipitation: float = WET_DAY_PRECIPITATION
    wind_speed: float | None = PLACEHOLDER_WIND


def cache_key(provider_key: Column, days: int = FORECAST_DAYS) -> Column:
    return F.concat(provider_key, F.lit(f"_{days}"))


def parse_item(text: Column) -> Column:
    return parse_lenient(text, ITEM_SCHEMA)


def _parse_first_items(body: Column, item_schema: str, days: int) -> Column:
    response = parse_strict(body, f"struct<DailyForecasts: array<{item_schema}>>")
    return F.slice(response["DailyForecasts"], 1, days)


def extract_raw_items(body: Column, days: int = FORECAST_DAYS) -> Column:
    """Return the first ``days`` forecast items of a response body as raw JSON strings.

    The result is null unless the body is valid JSON with a ``DailyForecasts`` array.
    """
    raw_items = _parse_first_items(body, "string", days)
    unquoted = _parse_first_items(remove_quotes_in_strings(body), "string", days)
    return F.when(
        has_quotes_in_strings(body), mask_string_elements(raw_items, unquoted)
    ).otherwise(raw_items)


def parse_typed_items(body: Column, days: int = FORECAST_DAYS) -> Column:
    """Return the same items as `extract_raw_items`, parsed into structs.

    Falls back to per-item parsing only when the body contains a value of the wrong type.
    """
    return F.coalesce(
        _parse_first_items(body, ITEM_SCHEMA, days),
        F.transform(extract_raw_items(body, days), parse_item),
    )


def weather_columns(
    item: Column, defaults: ForecastDefaults = ForecastDefaults()
) -> dict[str, Column]:
    """Map a parsed item to the stored weather columns. The temperature is the daily maximum."""
    day = item["Day"]
    wet_day_precipitation = defaults.wet_day_precipitation
    return {
        "date": local_date(item["Date"]),
        "temperature": item["Temperature"]["Maximum"]["Value"],
        "humidity": F.lit(defaults.humidity),
        "precipitation": F.when(
            day["HasPrecipitation"], wet_day_precipitation
        ).otherwise(0.0),
        "wind_speed": F.coalesce(
            day["Wind"]["Speed"]["Value"], F.lit(defaults.wind_speed)
        ),
    }


def item_reject_reason(item: Column) -> Column:
    """Return the first of `ITEM_REJECT_REASONS` that applies to a parsed item, or null if valid."""
    return (
        F.when(local_date(item["Date"]).isNull(), "bad_date")
        .when(item["Day"].isNull(), "no_day")
        .when(item["Temperature"]["Maximum"]["Value"].isNull(), "bad_temperature")
    )


def read_cache_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the cache files in a folder, treating a missing folder as an empty cache."""
    return read_documents(spark, folder, missing_ok=True)


def cache_file_entries(files: DataFrame) -> DataFrame:
    """Return ``file_id``, ``cache_key`` and raw JSON ``items`` for each key with an array value.

    A cache file is a JSON object mapping cache keys to forecast items. Corrupt files are treated
    as empty, and duplicate keys within a file resolve to their last occurrence.
    """
    return deduplicate_cache_members(
        cache_file_members(files).where(F.isnull("reason"))
    )


def cache_file_members(files: DataFrame) -> DataFrame:
    """Return each ``cache_key`` with its raw ``items``; corrupt files get a reject ``reason``."""
    content = F.col("content")
    raw_members = object_members(content, "array<string>")
    masked_members = F.zip_with(
        raw_members,
        object_members(remove_quotes_in_strings(content), "array<string>"),
        lambda raw, unquoted: raw.withField(
            "value", mask_string_elements(raw["value"], unquoted["value"])
        ),
    )
    parsed = F.when(has_quotes_in_strings(content), masked_members).otherwise(
        raw_members
    )
    key = F.col("entry.key").alias("cache_key")
    items = F.col("entry.value").alias("items")
    return explode_document_entries(files, parsed).select(
        "file_id", "entry_pos", key, items, "reason"
    )


def deduplicate_cache_members(members: DataFrame) -> DataFrame:
    """Of the `cache_file_members` of sound files, each key's last in its file, if an array."""
    entries = keep_last(members.drop("reason"), ["file_id", "cache_key"], ["entry_pos"])
    return entries.where(F.col("items").isNotNull()).drop("entry_pos")


def parse_cached_forecasts(files: DataFrame) -> DataFrame:
    """Parse cache files into one typed row per forecast item, including incomplete items."""
    items = cache_file_entries(files).select(
        "file_id", "cache_key", F.posexplode("items")
    )
    day_limit = F.regexp_extract("cache_key", _CACHE_KEY, 2).try_cast("int")
    provider_key = F.when(
        day_limit.isNotNull(), F.regexp_extract("cache_key", _CACHE_KEY, 1)
    )
    return items.withColumn("item", parse_item(F.col("col"))).select(
        "file_id",
        "cache_key",
        (F.col("pos") + 1).alias("item_pos"),
        provider_key.alias("provider_key"),
        day_limit.alias("day_limit"),
        local_date(F.col("item.Date")).alias("date"),
        F.col("item.EpochDate").alias("epoch_date"),
        F.col("item.Temperature.Minimum.Value").alias("min_temp"),
        F.col("item.Temperature.Maximum.Value").alias("max_temp"),
        F.col("item.Day.HasPrecipitation").alias("day_wet"),
        F.col("item.Night.HasPrecipitation").alias("night_wet"),
        F.col("item.Day.Wind.Speed.Value").alias("wind_speed"),
    )
