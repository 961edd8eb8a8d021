"""Dutch national grid (EPSG:28992, "RD") to WGS84 longitude and latitude.

Uses the published polynomial approximation of Schreutelkamp and Strang van
Hees (2001): with dX = (x - 155000) * 1e-5 and dY = (y - 463000) * 1e-5,
latitude and longitude in arc seconds are polynomials in dX and dY around
the Amersfoort reference point.  Accurate to well under a metre inside the
Netherlands, which is where the grid is defined.
"""

from __future__ import annotations

# Reference point of the grid: false origin in metres and its WGS84 position.
RD_X0, RD_Y0 = 155000.0, 463000.0
PHI0, LAM0 = 52.15517440, 5.38720621

# Latitude coefficients K[p, q] of dX^p * dY^q, in arc seconds.
LAT_COEFFICIENTS = {
    (0, 1): 3235.65389, (2, 0): -32.58297, (0, 2): -0.24750, (2, 1): -0.84978,
    (0, 3): -0.06550, (2, 2): -0.01709, (1, 0): -0.00738, (4, 0): 0.00530,
    (2, 3): -0.00039, (4, 1): 0.00033, (1, 1): -0.00012,
}
# Longitude coefficients L[p, q] of dX^p * dY^q, in arc seconds.
LON_COEFFICIENTS = {
    (1, 0): 5260.52916, (1, 1): 105.94684, (1, 2): 2.45656, (3, 0): -0.81885,
    (1, 3): 0.05594, (3, 1): -0.05607, (0, 1): 0.01199, (3, 2): -0.00256,
    (1, 4): 0.00128, (0, 2): 0.00022, (2, 0): -0.00022, (5, 0): 0.00026,
}


def _poly_sql(coefficients: dict, dx: str, dy: str) -> str:
    terms = []
    for (p, q), k in coefficients.items():
        factors = [repr(k)] + [dx] * p + [dy] * q
        terms.append("*".join(factors))
    return "(" + " + ".join(terms) + ")"


def rd_to_wgs84_sql(x: str, y: str, lon_name: str = "lon", lat_name: str = "lat") -> str:
    """SQL for a ``named_struct(lon, lat)`` from grid coordinate expressions."""
    dx = f"(({x}) - {RD_X0!r}) * 1e-5"
    dy = f"(({y}) - {RD_Y0!r}) * 1e-5"
    lat = f"{PHI0!r} + {_poly_sql(LAT_COEFFICIENTS, dx, dy)} / 3600.0"
    lon = f"{LAM0!r} + {_poly_sql(LON_COEFFICIENTS, dx, dy)} / 3600.0"
    return f"named_struct('{lon_name}', {lon}, '{lat_name}', {lat})"


def reproject_geometry_sql(geometry: str = "geometry") -> str:
    """Nested ``transform`` over polygons, rings and vertices."""
    vertex = rd_to_wgs84_sql("v.x", "v.y")
    return (f"transform({geometry}, p -> transform(p, r -> transform(r, v -> {vertex})))")


def ring_moments_sql(ring: str) -> str:
    """Signed shoelace area and first moments of one closed ring.

    Returns ``named_struct(a, mx, my)`` where a is twice the signed area and
    mx, my are six times the signed first moments; the centroid of the ring is
    ``(mx / 3a, my / 3a)``.
    """
    cross = (f"(element_at({ring}, i).x * element_at({ring}, i + 1).y"
             f" - element_at({ring}, i + 1).x * element_at({ring}, i).y)")
    terms = (f"transform(sequence(1, greatest(size({ring}) - 1, 1)), i -> "
             f"if(size({ring}) < 2, named_struct('a', 0D, 'mx', 0D, 'my', 0D), named_struct("
             f"'a', {cross}, "
             f"'mx', (element_at({ring}, i).x + element_at({ring}, i + 1).x) * {cross}, "
             f"'my', (element_at({ring}, i).y + element_at({ring}, i + 1).y) * {cross})))")
    return (f"aggregate({terms}, named_struct('a', 0D, 'mx', 0D, 'my', 0D), "
            f"(acc, t) -> named_struct('a', acc.a + t.a, 'mx', acc.mx + t.mx, 'my', acc.my + t.my))")


def area_moments_sql(geometry: str = "geometry") -> str:
    """Sum of ring moments over all polygons; the first ring of a polygon
    adds its absolute area, every further ring (a hole) subtracts it."""
    per_ring = (f"transform({geometry}, p -> transform(p, (r, j) -> "
                f"named_struct('m', {ring_moments_sql('r')}, 'hole', j > 0)))")
    flat = f"flatten({per_ring})"
    sign = "(if(t.hole, -1D, 1D) * signum(t.m.a))"
    return (f"aggregate({flat}, named_struct('a', 0D, 'mx', 0D, 'my', 0D), "
            f"(acc, t) -> named_struct('a', acc.a + {sign} * t.m.a, "
            f"'mx', acc.mx + {sign} * t.m.mx, 'my', acc.my + {sign} * t.m.my))")
