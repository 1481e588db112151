"""Great-circle distances and coordinate conversion on a spherical Earth."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def distance_km(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> Column:
    """Compute great-circle distance with the haversine formula, which is stable at short range."""
    sin_half_dlat = F.sin(F.radians(F.col(lat_b) - F.col(lat_a)) / 2)
    sin_half_dlng = F.sin(F.radians(F.col(lng_b) - F.col(lng_a)) / 2)
    cos_lat_product = F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b))
    haversine = F.pow(sin_half_dlat, 2) + cos_lat_product * F.pow(sin_half_dlng, 2)
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )


def to_cartesian_km(lat: str, lng: str) -> tuple[Column, Column, Column]:
    """Convert latitude and longitude to Earth-centred Cartesian x, y and z in kilometres."""
    lat_rad, lng_rad = F.radians(lat), F.radians(lng)
    xy_radius = EARTH_RADIUS_KM * F.cos(lat_rad)
    return (
        xy_radius * F.cos(lng_rad),
        xy_radius * F.sin(lng_rad),
        EARTH_RADIUS_KM * F.sin(lat_rad),
    )
