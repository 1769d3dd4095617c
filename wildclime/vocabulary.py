"""Domain constants and default settings."""

# Ordered enumerations. A label's index is its key in the star schema.
REGIONS = ("globe", "africa", "europe", "gulfOfAmerica")
TRENDS = ("Unknown", "Stable", "Decreasing", "Increasing")
CATEGORIES = (
    "Not Evaluated",
    "Data Deficient",
    "Least Concern",
    "Near Threatened",
    "Vulnerable",
    "Endangered",
    "Critically Endangered",
    "Extinct in the Wild",
    "Extinct",
)

FIRST_ASSESSED_KEY = CATEGORIES.index("Least Concern")
ASSESSED_CATEGORIES = CATEGORIES[FIRST_ASSESSED_KEY:]
SECURE_CATEGORIES = ("Least Concern", "Near Threatened")
THREATENED_CATEGORIES = ("Vulnerable", "Endangered", "Critically Endangered")

# Anomalies from this year on count as recent.
RECENT_YEAR = 2020

# Number of days retained per forecast, and the provider's rate limit.
FORECAST_DAYS = 5
HOURLY_REQUEST_LIMIT = 50

# HTTP status codes for successful and rate-limited requests.
STATUS_OK = 200
STATUS_RATE_LIMITED = 503

# Placeholder values: the provider omits humidity, reports rain only as a flag and often omits wind.
PLACEHOLDER_HUMIDITY = 50.0
WET_DAY_PRECIPITATION = 50.0
PLACEHOLDER_WIND = 0.0

# Standard location reference data: the core cities in ID order, and the area-to-city mapping.
CORE_CITIES = (
    "Antananarivo",
    "Sao Paulo",
    "Sydney",
    "Cape Town",
    "Buenos Aires",
    "Jakarta",
    "Mumbai",
    "Nairobi",
    "Lima",
    "Bangkok",
    "Bogotá",
    "Kuala Lumpur",
    "Manila",
    "San José",
    "Auckland",
    "Hanoi",
    "Delhi",
    "Santiago",
    "Melbourne",
    "Accra",
)
AFRICAN_CITIES = ("Cape Town", "Nairobi", "Accra")
AMERICAN_CITIES = ("Sao Paulo", "Buenos Aires", "Lima", "Bogotá", "Santiago")
STANDARD_AREAS = (
    ("globe", "region", CORE_CITIES),
    ("africa", "region", AFRICAN_CITIES),
    ("europe", "region", ()),
    ("gulfOfAmerica", "region", AMERICAN_CITIES),
    ("Global", "scope", CORE_CITIES),
    ("Africa", "scope", AFRICAN_CITIES),
    ("Northern Africa", "scope", AFRICAN_CITIES),
    ("Western Africa", "scope", AFRICAN_CITIES),
    ("Pan-Africa", "scope", AFRICAN_CITIES),
    ("Mediterranean", "scope", AFRICAN_CITIES),
    ("Gulf of America", "scope", AMERICAN_CITIES),
    ("Europe", "scope", ()),
    ("Persian Gulf", "scope", ()),
)
