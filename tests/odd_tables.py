"""Edge-case rows for a complete data directory. All data, including corrupt text, is synthetic."""

import json
from datetime import date

from tests.support import body, card, item, march, response, table_row
from wildclime import schemas

LARGE_ID = 5_000_000_000
LONG_CITY = "Saint Mary's Church in the Hollow of the White Hazel"

LOCATIONS = [
    (1, "k1", "San José"),
    (2, "k2", "Santiago"),
    (3, "k3", None),
    (4, "k4", "Santiago"),
    (5, "k1", "Port 100%"),
    (6, "k_6", LONG_CITY),
    (7, "k7", ""),
    (LARGE_ID, "silent", "Åby"),
]

AREA_CITIES = [
    ("globe", "region", ["Santiago", "Nowhere", None, "San José", "Santiago"]),
    ("africa", "region", ["Åby"]),
    ("europe", "region", []),
    ("lost", "region", ["Nowhere"]),
    ("Global", "scope", ["Åby", "Santiago", "San José"]),
    ("globe", "scope", ["Port 100%"]),
    ("Port", "scope", []),
    ("San", "scope", ["Nowhere"]),
]

EDGE_CASE_ITEMS = [
    7,
    item(5, "21.5"),
    item(5, Day=[{"HasPrecipitation": True}]),
    item(5, 19, wet="true", wind="calm", EpochDate=1.5, Night={"HasPrecipitation": 1}),
    item(6, Date="2025-02-30T07:00:00Z"),
    item(7, EpochDate=1741330800),
    None,
]

FORECAST_RESPONSES = [
    response(1, "k1", None, 503),
    response(1, "k1", None, 503),
    response(
        2,
        "k1",
        body(item(2, 30.0), item(3, 10.0, True, 4.5), item(3, 11.0), item(4)),
        hour=9,
    ),
    response(3, "k1", body(item(3, 12.0), item(4, 25.0, True)), hour=2),
    response(4, "k1", body(item(4, 26.0, True), item(4, 27.0)), hour=9),
    response(5, "k2", body(*EDGE_CASE_ITEMS)),
    response(5, "k2", body(*EDGE_CASE_ITEMS)),
    response(6, "k3", body(item(1))[:-1]),
    response(7, "k3", body(item(2)) + " trailing"),
    response(8, "k3", '{"DailyForecasts": "none"}'),
    response(9, "k3", f"[{body(item(3))}]"),
    response(10, "k3", None),
    response(11, "k3", body(item(1, 5.0))),
    *(response(n, "k4", None, 503, hour=1) for n in range(12, 16)),
    response(16, "k4", body(item(8))),
    response(17, "k_6", body()),
    response(18, "stranger", body(item(1), item(2, None))),
    response(19, "k7", body(item(1)), None),
    response(LARGE_ID, "k7", body(item(2)), 404),
]

ANOMALY_RECORDS = [
    (1, "globe", "2021", "n/a"),
    (2, "globe", " 2021\n", "+.5"),
    (3, "globe", "2021", "5.0e-1"),
    (4, "globe", "2021", "0.7"),
    (5, "globe", "2020", "1."),
    (6, "globe", "2009", "-0.0"),
    (7, "globe", "2009", "0"),
    (8, "globe", "2019", "1"),
    (9, "globe", "2018", "1"),
    (10, "GLOBE", "2020", "0.1"),
    (11, "globe ", "2020", "0.1"),
    (12, "europe", "2020", "0.2"),
    (13, "lost", "0999", "0.3"),
    (14, "africa", "２０２０", "0.4"),
    (15, "africa", "2020", "1e999"),
    (16, "africa", "2020", "0.4d"),
    (17, "africa", "", None),
    (LARGE_ID, "africa", "2022", "-1.25"),
]

SPECIES_RECORDS = [
    (1, "Avis una", "Wren", "Stable", "Least Concern", "Global"),
    (2, "Avis duo", "Wren", "Decreasing", "Vulnerable", "Sant"),
    (3, "Avis una", "Lark", None, "Endangered", "Pan-Africa and Europe"),
    (4, "Avis tres", "Lark", "stable", None, ""),
    (5, "Mus unus", None, "Unknown", "Extinct", "Global"),
    (6, "Mus duo", "", "Increasing", "extinct", "Port"),
    (7, "Mus tres", "", "Stable", "Near Threatened", "Gulf of America"),
    (8, "", " ", "Stable", "Vulnerable", "San"),
    (9, "Ulmus", " ", "Stable", "Vulnerable", None),
    (10, "Ulmus", "𝓠uail", "Stable", "Data Deficient", "0%"),
    (11, "Rana", "ｑuail", "Stable", "Vulnerable", "San Jose"),
    (12, "Rana", "Frog", "Stable", "Vulnerable", LONG_CITY[3:-3]),
    (13, "Bufo", "Toad", "Stable", "Vulnerable", LONG_CITY[:-1] + "xx"),
    (14, "Bufo", "Wren", None, None, "José"),
    (LARGE_ID, "Picea", "Spruce", "Stable", "Least Concern", "S_n"),
]

WEATHER = [
    (1, 1, date(2024, 11, 1), 0.25, 50.0, 0.0),
    (2, 1, march(2), None, 50.0, 50.0),
    (3, 2, march(2), -0.04, 50.0, 0.0),
    (4, 3, march(1), 5.0, 40.0, 0.0),
    (5, 99, date(1969, 12, 30), None, 50.0, 0.0),
    (LARGE_ID, LARGE_ID, march(1), 1234567890.35, 50.0, 50.0),
]

WEATHER_DETAILS = [
    (1, 1, march(2), 0.0),
    (2, 1, march(3), None),
    (3, 2, march(2), None),
    (4, 5, march(4), 9.0),
    (LARGE_ID, 98, march(1), 3.0),
]

SPECIES = [
    (1, None, "Stable", "Vulnerable", 1),
    (2, None, None, None, 1),
    (3, "Wren", "Decreasing", "Endangered", 2),
    (4, "Wren", "Stable", None, 1),
    (5, "Wren", "Decreasing", "Vulnerable", 1),
    (6, "", "", "", 1),
    (7, " ", "stable", "vulnerable", 3),
    (8, "𝓠uail of a name beyond eighteen", "Unknown", "Extinct", LARGE_ID),
    (9, "ｑuail", "Unknown", "Extinct", 99),
    (LARGE_ID, "Hermit", "Stable", "Endangered", 4),
]

CLIMATE = [
    (1, "arctic", 2020, 2.0, 1),
    (2, "globe", 2020, None, 1),
    (3, "globe", 2019, 9.0, 1),
    (4, "Globe", 2024, -0.004, 2),
    (LARGE_ID, "africa", 2021, 1.005, 97),
]

LISTING = {
    "Common Name": "Wren",
    "Red List Category": "Vulnerable",
    "Location": "Pan-Africa",
}

DUPLICATE_KEYS_JSON = (
    f'{{"k7_5": [], "k7_5": [{json.dumps(item(3))}], "k4_5": [], "k4_5": 1}}'
)

LANDED_FILES = [
    (1, "forecast_cache", json.dumps({"k2_5": [item(9)]})[:-2]),
    (
        2,
        "forecast_cache",
        json.dumps({"k2_5": EDGE_CASE_ITEMS, "k3_5": "[]", "k4_3": [item(1)]}),
    ),
    (3, "forecast_cache", json.dumps({"k2_5": [item(9)], "k_6_5": [], "plain": [{}]})),
    (4, "forecast_cache", DUPLICATE_KEYS_JSON),
    (5, "forecast_cache", "[]"),
    (6, "forecast_cache", None),
    (
        7,
        "anomalies",
        '[["AFRICA", 2021, 0.5], 3, ["globe", "2020"], ["globe", "2020", "1"]]',
    ),
    (
        8,
        "anomalies",
        '[[null, "2020", "1"], ["globe", "2020", null], ["arctic", " 2020", "2"]]',
    ),
    (9, "anomalies", '[["globe", "2020", "3"], ["globe", "2020", "3", "4"], null]'),
    (10, "anomalies", '[["globe", "2022", "3"]] x'),
    (11, "anomalies", "[]"),
    (12, "anomalies", "{}"),
    (
        13,
        "species",
        f'{{"A": {{}}, "B": {json.dumps(LISTING)}, "\\u0041": {json.dumps(LISTING)}}}',
    ),
    (
        14,
        "species",
        '{"C": null, "B": {"Common Name": "", "Population Status": "Stable"}}',
    ),
    (15, "species", "{'D': {}}"),
    (16, "species", "{}"),
    (17, "species", ""),
    (18, "counts", "Region,Red List Name,Species Count\r\nglobe,Extinct,3\r\n"),
    (LARGE_ID, "notes", "{}"),
]

TABLES = {
    schemas.LOCATIONS: LOCATIONS,
    schemas.AREA_CITIES: AREA_CITIES,
    schemas.FORECAST_RESPONSES: FORECAST_RESPONSES,
    schemas.ANOMALY_RECORDS: ANOMALY_RECORDS,
    schemas.SPECIES_RECORDS: SPECIES_RECORDS,
    schemas.LANDED_FILES: LANDED_FILES,
    schemas.ANOMALY_PAGES: [(1, "", "globe", table_row("", "") + table_row(2021, 0.5))],
    schemas.SPECIES_PAGES: [(1, "", card("Avis una")), (2, "", None)],
    schemas.WEATHER: WEATHER,
    schemas.WEATHER_DETAILS: WEATHER_DETAILS,
    schemas.SPECIES: SPECIES,
    schemas.CLIMATE: CLIMATE,
}
