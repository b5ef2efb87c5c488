"""Categorical values and valid ranges for the point count protocol."""

FOREST = "Forest"
GRASSLAND = "Grassland"
HABITATS = (FOREST, GRASSLAND)

# Placeholder for a sex or distance that the observer left blank.
NOT_RECORDED = "Not Recorded"

# Categories in chart display order.
SEASONS = ("Spring", "Summer", "Fall", "Winter")
DISTANCE_BANDS = ("<= 50 Meters", "50 - 100 Meters", NOT_RECORDED)
DISTURBANCE_LEVELS = (
    "No effect on count",
    "Slight effect on count",
    "Moderate effect on count",
    "Serious effect on count",
)

# Inclusive (min, max) bounds for plausible weather readings.
PLAUSIBLE_RANGES = {"temperature": (-20, 120), "humidity": (0, 100)}

# Edges of the nine three-degree bins of the temperature chart.
TEMPERATURE_EDGES = (10, 13, 16, 19, 22, 25, 28, 31, 34, 37)

# Codes and names of the National Capital Region parks, used when no unit table is supplied.
DEFAULT_UNIT_NAMES = {
    "ANTI": "Antietam National Battlefield",
    "CATO": "Catoctin Mountain Park",
    "CHOH": "Chesapeake & Ohio Canal NHP",
    "GWMP": "George Washington Memorial Parkway",
    "HAFE": "Harpers Ferry NHP",
    "MANA": "Manassas National Battlefield Park",
    "MONO": "Monocacy National Battlefield",
    "NACE": "National Capital East Parks",
    "PRWI": "Prince William Forest Park",
    "ROCR": "Rock Creek Park",
    "WOTR": "Wolf Trap National Park for the Performing Arts",
}
