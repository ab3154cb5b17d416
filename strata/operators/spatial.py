"""Geographic jobs over current breweries with a valid point.

Proximity searches never pair every point with every other: points are
bucketed into latitude bands and longitude cells, each point probes only the
cells that can hold a point within the search radius, and candidate pairs come
from an equi-join on the cell key followed by the exact great-circle test.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.geo import EARTH_RADIUS_KM, haversine_km, valid_point
from strata.functions.text import normal_text, parse_number, with_normal_lookup
from strata.operators.quality import in_box
from strata.operators.transforms import with_position

KM_PER_DEGREE = math.pi * EARTH_RADIUS_KM / 180.0


def located(current: DataFrame) -> DataFrame:
    """Current breweries with a usable point."""
    return current.where(valid_point(F.col("latitude"), F.col("longitude")))


def geo_grid_density(current: DataFrame) -> DataFrame:
    """Breweries per one-degree cell (coordinates rounded down)."""
    p = located(current)
    return p.groupBy(F.floor("latitude").cast("int").alias("cell_lat"),
                     F.floor("longitude").cast("int").alias("cell_lon")).agg(
        F.count(F.lit(1)).alias("breweries"))


def impute_missing_coordinates(current: DataFrame) -> DataFrame:
    """A location for breweries lacking one: the mean point of the same city and state."""
    n = with_normal_lookup(current, ["city", "state"]).withColumn(
        "ok", F.coalesce(valid_point(F.col("latitude"), F.col("longitude")), F.lit(False)))
    donors = (n.where(F.col("ok") & F.col("n_city").isNotNull() & F.col("n_state").isNotNull())
              .groupBy("n_city", "n_state").agg(F.avg("latitude").alias("d_lat"), F.avg("longitude").alias("d_lon"),
                                                F.count(F.lit(1)).alias("donors")))
    need = n.where(~F.col("ok"))
    j = need.join(donors, ["n_city", "n_state"], "left")
    return j.select("id", F.col("d_lat").alias("latitude"), F.col("d_lon").alias("longitude"),
                    F.coalesce("donors", F.lit(0)).cast("long").alias("donors"))


def group_medians(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Exact median of `value` per group (even counts average the two middle values).

    Values are globally sorted by (group, value) across tasks and numbered, so a
    group holding a third of all rows is spread over many tasks instead of being
    gathered into one; the median is then read from the numbered positions.
    """
    vals = df.select(*keys, F.col(value).alias("__v")).where(F.col("__v").isNotNull())
    numbered = with_position(vals, [F.asc_nulls_first(k) for k in keys] + [F.asc("__v")], "__pos")
    ranges = numbered.groupBy(*[F.col(k).alias(f"__r_{k}") for k in keys]).agg(
        F.min("__pos").alias("__start"), F.count(F.lit(1)).alias("__n"))
    lo = F.col("__start") + F.floor((F.col("__n") - 1) / 2)
    hi = F.col("__start") + F.ceil((F.col("__n") - 1) / 2)
    cond = [F.col(k).eqNullSafe(F.col(f"__r_{k}")) for k in keys]
    j = numbered.join(ranges, cond).where((F.col("__pos") == lo) | (F.col("__pos") == hi))
    return j.groupBy(*keys).agg(F.avg("__v").alias(value))


def coordinate_outliers(current: DataFrame, min_group: int = 5, max_km: float = 50.0) -> DataFrame:
    """Breweries farther than `max_km` from the median point of their city (cities of 5+)."""
    p = with_normal_lookup(located(current), ["city", "state"])
    p = p.where(F.col("n_city").isNotNull() & F.col("n_state").isNotNull()).select(
        "id", "n_state", "n_city", "latitude", "longitude").checkpoint(eager=True)
    sizes = p.groupBy("n_state", "n_city").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_group)
    big = p.join(sizes.select("n_state", "n_city"), ["n_state", "n_city"])
    centre = group_medians(big, ["n_state", "n_city"], "latitude").join(
        group_medians(big, ["n_state", "n_city"], "longitude"), ["n_state", "n_city"])
    centre = centre.select("n_state", "n_city", F.col("latitude").alias("c_lat"), F.col("longitude").alias("c_lon"))
    j = big.join(centre, ["n_state", "n_city"]).withColumn(
        "distance_km", haversine_km(F.col("latitude"), F.col("longitude"), F.col("c_lat"), F.col("c_lon")))
    return j.where(F.col("distance_km") > max_km).select(
        "id", F.col("n_state").alias("state"), F.col("n_city").alias("city"), "distance_km")


def coordinate_drift(appearances: DataFrame) -> DataFrame:
    """How far each brewery moved between consecutive appearances: `id, run_id, previous_run_id, distance_km`.

    Input: a row per brewery and run with its start, coordinates as text. Appearances
    without a usable point are passed over, so a move across them still counts once.
    """
    points = located(appearances.select("id", "run_id", "started_at", *(parse_number(c).alias(c) for c in ("latitude", "longitude"))))
    before = Window.partitionBy("id").orderBy("started_at", "run_id")  # an id has one row per run
    moves = points.select("*", *(F.lag(c).over(before).alias(f"old_{c}") for c in ("run_id", "latitude", "longitude")))
    moved = moves.where((F.col("latitude") != F.col("old_latitude")) | (F.col("longitude") != F.col("old_longitude")))
    return moved.select("id", "run_id", F.col("old_run_id").alias("previous_run_id"), haversine_km(
        F.col("old_latitude"), F.col("old_longitude"), F.col("latitude"), F.col("longitude")).alias("distance_km"))


def _box_cells(geo_areas: DataFrame) -> DataFrame:
    """Each state box with the one-degree cells it touches (edges included)."""
    return geo_areas.select(
        "state", "min_latitude", "max_latitude", "min_longitude", "max_longitude",
        F.explode(F.sequence(F.floor("min_latitude"), F.floor("max_latitude"))).alias("cell_lat"),
        F.sequence(F.floor("min_longitude"), F.floor("max_longitude")).alias("lons"),
    ).select("*", F.explode("lons").alias("cell_lon")).drop("lons")


def coordinates_outside_state(current: DataFrame, geo_areas: DataFrame) -> DataFrame:
    """Breweries whose valid point lies outside their own state's box, and the state it lies in."""
    p = with_normal_lookup(located(current), ["state"])
    own = geo_areas.select(normal_text(F.col("state")).alias("n_state"), F.col("state").alias("own_state"),
                           "min_latitude", "max_latitude", "min_longitude", "max_longitude")
    p = p.join(own, "n_state").where(~in_box(F.col("latitude"), F.col("longitude")))
    p = p.select("id", "own_state", "latitude", "longitude",
                 F.floor("latitude").cast("long").alias("cell_lat"),
                 F.floor("longitude").cast("long").alias("cell_lon"))
    cells = _box_cells(geo_areas).select(
        F.col("state").alias("loc_state"), "cell_lat", "cell_lon",
        *[F.col(c).alias(f"b_{c}") for c in ("min_latitude", "max_latitude", "min_longitude", "max_longitude")])
    hit = p.join(cells, ["cell_lat", "cell_lon"], "left").withColumn(
        "inside", in_box(F.col("latitude"), F.col("longitude"), "b_"))
    first = F.min(F.when(F.col("inside"), F.col("loc_state")))
    return hit.groupBy("id", "own_state", "latitude", "longitude").agg(first.alias("located_state")).select(
        "id", F.col("own_state").alias("state"), "latitude", "longitude", "located_state")


def repair_coordinates(current: DataFrame, geo_areas: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Recover coordinates that are swapped or have decimal commas: `id, longitude, latitude, repair`, and the columns `keep`.

    Input: current breweries with coordinates as text. Each pair of texts is read as it
    is, with commas as decimal points, and the other way round. The first reading that
    lies in the box of the brewery's state is taken, and `repair` names it (`comma` or
    `swapped`; null as written). Where none does, or no known state is given, the
    values stay as they are written. Repaired coordinates fit as they are, so a second
    repair changes nothing.
    """
    sides = ("min_latitude", "max_latitude", "min_longitude", "max_longitude")
    boxes = geo_areas.groupBy(normal_text(F.col("state")).alias("n_state")).agg(F.min(F.struct("state", *sides)).alias("box")).select("n_state", *(f"box.{c}" for c in sides))
    rows = with_normal_lookup(current.select(*dict.fromkeys(("id", "state", "longitude", "latitude", *keep))), ["state"]).join(boxes, "n_state", "left")
    written, comma = ([parse_number(F.translate(c, ",", point)) if point else parse_number(F.col(c)) for c in ("longitude", "latitude")] for point in ("", "."))
    readings = {"": written, "comma": comma, "swapped": written[::-1]}
    rows = rows.select("*", F.array(*(F.struct(F.lit(name).alias("name"), lon.alias("lon"), lat.alias("lat")) for name, (lon, lat) in readings.items())).alias("readings"))
    fits = F.filter("readings", lambda r: F.coalesce(in_box(r["lat"], r["lon"]), F.lit(False)))
    chosen = rows.withColumn("chosen", F.coalesce(F.get(fits, F.lit(0)), F.col("readings")[0]))
    return chosen.select("id", F.col("chosen.lon").alias("longitude"), F.col("chosen.lat").alias("latitude"),
                         F.when(F.col("chosen.name") != "", F.col("chosen.name")).alias("repair"), *keep)


def _probe_cells(lat: Column, lon: Column, radius_km: float, cell_deg: float) -> Column:
    """Array of (band, cell) keys that can hold a point within `radius_km` of (lat, lon)."""
    dlat = radius_km / KM_PER_DEGREE
    reach = F.least(F.lit(90.0), F.abs(lat) + F.lit(dlat))
    # Two points within the radius differ in longitude by at most
    # 2 asin(sin(r / 2R) / cos(lat)), taking the latitude nearest a pole.
    ratio = F.lit(math.sin(radius_km / (2 * EARTH_RADIUS_KM))) / F.cos(F.radians(reach))
    dlon = F.when(ratio < 1.0, F.degrees(2 * F.asin(ratio)))
    n_cells, lon_step = _lon_grid(cell_deg)
    lo_band = F.floor((lat - dlat) / cell_deg)
    hi_band = F.floor((lat + dlat) / cell_deg)
    lo_cell = F.when(dlon.isNull(), F.lit(0)).otherwise(F.floor((lon - dlon + 180.0) / lon_step))
    hi_cell = F.when(dlon.isNull(), F.lit(n_cells - 1)).otherwise(F.floor((lon + dlon + 180.0) / lon_step))
    bands = F.sequence(lo_band.cast("long"), hi_band.cast("long"))
    cells = F.transform(F.sequence(lo_cell.cast("long"), hi_cell.cast("long")),
                        lambda c: F.pmod(c, F.lit(n_cells)))
    cells = F.array_distinct(cells)
    return F.flatten(F.transform(bands, lambda b: F.transform(cells, lambda c: F.struct(b.alias("band"), c.alias("cell")))))


def _lon_grid(cell_deg: float) -> tuple[int, float]:
    """Longitude cells that tile the full circle exactly: (count, width in degrees)."""
    n_cells = int(math.ceil(360.0 / cell_deg))
    return n_cells, 360.0 / n_cells


def _home_cell(lat: Column, lon: Column, cell_deg: float) -> Column:
    n_cells, lon_step = _lon_grid(cell_deg)
    return F.struct(F.floor(lat / cell_deg).cast("long").alias("band"),
                    F.pmod(F.floor((lon + 180.0) / lon_step).cast("long"), F.lit(n_cells)).alias("cell"))


def pairs_within(points: DataFrame, radius_km: float, cell_deg: float | None = None) -> DataFrame:
    """All pairs (id_a < id_b) of points within `radius_km`, with their distance.

    Input: `id, latitude, longitude`. Each point is stored under its home cell and
    probes the cells its radius reaches; the equi-join on the cell key yields
    only nearby candidates, which the exact distance then filters.
    """
    cell_deg = cell_deg or max(radius_km / KM_PER_DEGREE, 1e-4)
    home = points.select(F.col("id").alias("id_b"), F.col("latitude").alias("lat_b"),
                         F.col("longitude").alias("lon_b"),
                         _home_cell(F.col("latitude"), F.col("longitude"), cell_deg).alias("k"))
    home = home.select("id_b", "lat_b", "lon_b", F.col("k.band").alias("band"), F.col("k.cell").alias("cell"))
    probes = points.select(F.col("id").alias("id_a"), F.col("latitude").alias("lat_a"),
                           F.col("longitude").alias("lon_a"),
                           F.explode(_probe_cells(F.col("latitude"), F.col("longitude"), radius_km, cell_deg)).alias("k"))
    probes = probes.select("id_a", "lat_a", "lon_a", F.col("k.band").alias("band"), F.col("k.cell").alias("cell"))
    cand = probes.join(home, ["band", "cell"]).where(F.col("id_a") < F.col("id_b"))
    cand = cand.withColumn("distance_km", haversine_km(F.col("lat_a"), F.col("lon_a"), F.col("lat_b"), F.col("lon_b")))
    return cand.where(F.col("distance_km") <= radius_km).select("id_a", "id_b", "distance_km")


def nearby_pairs(current: DataFrame, radius_km: float = 0.5) -> DataFrame:
    """Pairs of current breweries within `radius_km` of each other."""
    return pairs_within(located(current).select("id", "latitude", "longitude"), radius_km)


def _location_key(lat: Column, lon: Column) -> Column:
    """Exact location (equal coordinates)."""
    return F.struct(lat.alias("lat"), lon.alias("lon"))


#: Grid cells are 45 degrees wide at depth 0, and an eighth of that at each further depth (about 1.2 km at the last).
DEPTHS = 5


def _grid(depth: int) -> tuple[Column, Column]:
    """Row and column of a location's cell; a cell's parent has both shifted right by three bits."""
    return tuple(F.floor((F.col(c) + low) / 45.0 * 8.0 ** depth).cast("long") for c, low in (("lat_b", 90.0), ("lon_b", 180.0)))


def nearest_by_descent(points: DataFrame, places: DataFrame) -> DataFrame:
    """The nearest other place of each point, by halving in on it from coarse grid cells: `id, nearest_id, distance_km`.

    Input: `id, latitude, longitude` on both sides; a point does not meet the place with
    its own id. At each depth a point looks at one place of every cell still in question.
    The closest of these bounds the answer, and cells that lie wholly beyond the bound are
    dropped with all they hold. So a far-off point meets a few cells, not every place.
    """
    places = places.select(F.struct(F.col("id").alias("other"), F.col("latitude").alias("lat_b"), F.col("longitude").alias("lon_b")).alias("place")).select("place", "place.*")
    distance = haversine_km(F.col("latitude"), F.col("longitude"), F.col("seen.lat_b"), F.col("seen.lon_b"))
    near = points.select("id", "latitude", "longitude", F.expr("0L AS row"), F.expr("explode(array(0L, 1L)) AS column"))
    for depth in range(DEPTHS):
        row, column = _grid(depth)
        sides = [F.max(c) - F.min(c) for c in ("lat_b", "lon_b")]
        cells = places.groupBy(row.alias("new_row"), column.alias("new_column")).agg(
            F.min("place").alias("first"), F.max("place").alias("last"),
            ((sides[0] + sides[1] * F.max(F.cos(F.radians("lat_b")))) * KM_PER_DEGREE).alias("extent"))
        cells = cells.withColumns({"row": F.shiftright("new_row", 3), "column": F.shiftright("new_column", 3)})
        if depth == 0:
            cells = F.broadcast(cells)  # 45 cells at most
        met = (near.join(cells, ["row", "column"]).withColumn("seen", F.when(F.col("first.other") != F.col("id"), F.col("first")).otherwise(F.col("last")))
               .where(F.col("seen.other") != F.col("id")).withColumn("d", distance))
        bound = F.min("d").over(Window.partitionBy("id"))  # a few cells per point
        near = met.withColumn("bound", bound).where(F.col("d") - F.col("extent") <= F.col("bound") + 1e-6).select(
            "id", "latitude", "longitude", F.col("new_row").alias("row"), F.col("new_column").alias("column"))
    row, column = _grid(DEPTHS - 1)
    met = near.join(places.select(F.col("place").alias("seen"), row.alias("row"), column.alias("column")), ["row", "column"])
    best = met.where(F.col("seen.other") != F.col("id")).groupBy("id").agg(F.min(F.struct(distance.alias("d"), F.col("seen.other").alias("other"))).alias("b"))
    return best.select("id", F.col("b.other").alias("nearest_id"), F.col("b.d").alias("distance_km"))


def nearest_brewery(current: DataFrame, radii_km: Sequence[float] = (0.5, 2.0)) -> DataFrame:
    """For each located brewery, the nearest other one (ties to the smaller id).

    Breweries sharing an exact location are settled by aggregation: their
    nearest is the smallest other id there, at distance 0, so a location holding
    many breweries never pairs them all. The remaining breweries search the given
    radii over distinct locations (each represented by its smallest id). A point is
    settled once its nearest candidate lies within the searched radius, since no
    closer point can lie outside it. Points that have nobody so near find their
    neighbour by descent through a grid.
    """
    pts = located(current).select("id", "latitude", "longitude").withColumn(
        "loc", _location_key(F.col("latitude"), F.col("longitude")))
    groups = pts.groupBy("loc").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("m1"))
    second = (pts.join(groups.where("n > 1").select("loc", "m1"), "loc")
              .where(F.col("id") != F.col("m1")).groupBy("loc").agg(F.min("id").alias("m2")))
    shared = (pts.join(groups.where("n > 1"), "loc").join(second, "loc")
              .select("id", F.when(F.col("id") == F.col("m1"), F.col("m2")).otherwise(F.col("m1")).alias("nearest_id"),
                      F.lit(0.0).alias("distance_km")))
    locs = (groups.select(F.col("m1").alias("id"), F.col("loc.lat").alias("latitude"),
                          F.col("loc.lon").alias("longitude"), "n")
            .checkpoint(eager=True))
    alone = locs.where("n = 1").select("id", "latitude", "longitude")
    settled, pending = shared, alone
    for radius in radii_km:
        cell_deg = max(radius / KM_PER_DEGREE, 1e-4)
        home = locs.select(F.col("id").alias("other"), F.col("latitude").alias("lat_b"),
                           F.col("longitude").alias("lon_b"),
                           _home_cell(F.col("latitude"), F.col("longitude"), cell_deg).alias("k")).select(
            "other", "lat_b", "lon_b", F.col("k.band").alias("band"), F.col("k.cell").alias("cell"))
        probes = pending.select("id", "latitude", "longitude",
                                F.explode(_probe_cells(F.col("latitude"), F.col("longitude"), radius, cell_deg)).alias("k"))
        probes = probes.select("id", "latitude", "longitude", F.col("k.band").alias("band"), F.col("k.cell").alias("cell"))
        cand = probes.join(home, ["band", "cell"]).where(F.col("id") != F.col("other"))
        cand = cand.withColumn("d", haversine_km(F.col("latitude"), F.col("longitude"), F.col("lat_b"), F.col("lon_b")))
        best = cand.groupBy("id").agg(F.min(F.struct("d", "other")).alias("b"))
        found = best.where(F.col("b.d") <= radius).select(
            "id", F.col("b.other").alias("nearest_id"), F.col("b.d").alias("distance_km")).checkpoint(eager=True)
        settled = settled.unionByName(found)
        pending = pending.join(found.select("id"), "id", "left_anti").checkpoint(eager=True)
    return settled.unionByName(nearest_by_descent(pending, locs))
