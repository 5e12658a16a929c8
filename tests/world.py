"""A tiny hand-built world of places and one light scene per year.

Everything here is made up for the tests: a 4 x 4 scene at 0.5 degree cells
(lon 10..12, lat 18..20), study boxes, and places chosen to sit on scene and
box edges, with missing and NaN coordinates, repeats, moves between releases
and category names in the wrong case.
"""

import datetime as dt
import math
import os

import pandas as pd

NAN = float("nan")


def pixel_rows():
    rows = []
    for tile, nodata in ((2023, None), (2022, -999.0)):
        for r in range(4):
            for c in range(4):
                v = float(r * 4 + c)
                rows.append((tile, r, c, v))
    rows = [(t, r, c, v) for t, r, c, v in rows]
    # Odd cells of the 2023 scene: NaN, zero, negative, a flare, exact zone edges.
    odd = {(0, 1): NAN, (0, 2): 0.0, (0, 3): -0.5, (1, 0): 150.0, (1, 1): 1.0, (1, 2): 5.0,
           (1, 3): 15.0, (2, 0): 35.0, (2, 1): math.nextafter(35.0, 100.0), (2, 2): math.nextafter(1.0, 2.0)}
    out = []
    for t, r, c, v in rows:
        if t == 2023 and (r, c) in odd:
            v = odd[(r, c)]
        if t == 2022 and (r, c) == (3, 3):
            v = -999.0
        out.append((t, r, c, v))
    out.append(out[5])  # an exact repeat
    return out


PLACES = [
    # fsq_id, name, lat, lon, category, dt, refreshed
    ("a01", "West edge", 19.9, 10.0, "School", "2024-12-03", 1),
    ("a02", "North edge", 20.0, 10.7, "Shop", "2024-12-03", 1),
    ("a03", "East edge", 18.7, 12.0, "Park", "2024-12-03", 1),
    ("a04", "South edge", 18.0, 11.2, "Hotel", "2024-12-03", 1),
    ("a05", "Inside", 19.3, 10.3, "school", "2024-12-03", 1),
    ("a06", "Inside too", 19.3, 10.3, "Bank", "2024-12-03", 1),
    ("a07", None, 18.6, 11.6, None, "2024-12-03", 1),
    ("a08", "Tabs\tand  spaces ", 19.6, 11.1, "Restaurant ", "2024-12-03", 1),
    ("a09", "No latitude", None, 11.0, "Shop", "2024-12-03", 1),
    ("a10", "NaN longitude", 19.0, NAN, "Shop", "2024-12-03", 1),
    ("a11", "Null island", 0.0, 0.0, "Shop", "2024-12-03", 1),
    ("a12", "Moved away", 25.0, 15.0, "Restaurant", "2024-12-03", 1),
    ("a12", "Moved away", 19.1, 11.1, "Restaurant", "2024-11-05", 9),
    ("a13", "Renamed", 18.9, 10.9, "Pharmacy", "2024-12-03", 1),
    ("a13", "Old name", 18.9, 10.9, "Cafe", "2024-11-05", 9),
    ("a14", "Repeated", 19.4, 11.4, "ATM", "2024-12-03", 1),
    ("a14", "Repeated", 19.4, 11.4, "ATM", "2024-12-03", 1),
    ("a15", "देवनागरी ﬁ Ｆｕｌｌ", 18.2, 10.2, "Gas Station", "2024-12-03", 1),
    ("a16", "Out of range", 95.0, 10.0, "Shop", "2024-12-03", 1),
    ("a17", "Only old", 19.7, 10.6, "Hospital", "2024-11-05", 1),
    ("a18", "Flare", 19.4, 10.1, "Restaurant", "2024-12-03", 1),
]


def write_world(folder):
    os.makedirs(folder, exist_ok=True)
    base = dt.datetime(2024, 1, 1, 12, 0, 0, 123456)
    places = pd.DataFrame([
        {"fsq_id": f, "name": n, "latitude": la, "longitude": lo, "category_id": None, "category_name": c,
         "address": None, "locality": "Centre", "region": "R", "postcode": None, "country": "IN",
         "date_refreshed": pd.Timestamp(base + dt.timedelta(days=d), tz="UTC"), "dt": day}
        for f, n, la, lo, c, day, d in PLACES])
    places["latitude"] = places["latitude"].astype("float64")
    places["date_refreshed"] = places["date_refreshed"].astype("datetime64[us, UTC]")
    places.to_parquet(os.path.join(folder, "places.parquet"))
    tiles = pd.DataFrame([
        {"tile_id": 2023, "year": 2023, "product": "p", "tile_row": 0, "tile_col": 0, "west": 10.0, "north": 20.0,
         "dx": 0.5, "dy": 0.5, "width": 4, "height": 4, "crs": "EPSG:4326", "nodata": None},
        {"tile_id": 2022, "year": 2022, "product": "p", "tile_row": 0, "tile_col": 0, "west": 10.0, "north": 20.0,
         "dx": 0.5, "dy": 0.5, "width": 4, "height": 4, "crs": "EPSG:4326", "nodata": -999.0}])
    tiles["nodata"] = tiles["nodata"].astype("float64")
    tiles = tiles.astype({"year": "int32", "tile_row": "int32", "tile_col": "int32", "width": "int32",
                          "height": "int32"})
    tiles.to_parquet(os.path.join(folder, "light_tiles.parquet"))
    px = pd.DataFrame(pixel_rows(), columns=["tile_id", "px_row", "px_col", "value"]).astype(
        {"px_row": "int32", "px_col": "int32"})
    px.to_parquet(os.path.join(folder, "light_pixels.parquet"))
    areas = pd.DataFrame([
        (1, "whole", 18.0, 20.0, 10.0, 12.0), (2, "west_half", 18.0, 20.0, 10.0, 11.0),
        (3, "cut", 18.3, 19.2, 10.3, 11.2), (4, "off_grid", 1.0, 2.0, 1.0, 2.0)],
        columns=["area_id", "name", "south", "north", "west", "east"])
    areas.to_parquet(os.path.join(folder, "study_areas.parquet"))
    pd.DataFrame([("c1", "School", "Learning > School", 2)],
                 columns=["category_id", "category_name", "category_label", "level"]).astype(
        {"level": "int32"}).to_parquet(os.path.join(folder, "place_categories.parquet"))
    return folder
