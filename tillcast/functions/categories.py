"""Category groups: English product category labels mapped to eleven groups.

Matching is exact (case, white space and accents matter); any other label,
null included, falls in ``other``.  ``fashio_female_clothing`` is spelled as
the source data spells it.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

OTHER = "other"

# Category group -> English category labels that belong to it.
CATEGORY_GROUPS: dict[str, tuple[str, ...]] = {
    "arts": ("art", "arts_and_craftmanship", "cds_dvds_musicals", "dvds_blu_ray", "flowers"),
    "auto": ("auto",),
    "books": ("books_general_interest", "books_imported", "books_technical"),
    "construction": ("construction_tools_construction", "construction_tools_garden",
                     "construction_tools_lights", "construction_tools_safety",
                     "construction_tools_tools", "garden_tools", "home_construction"),
    "electronics": ("air_conditioning", "audio", "cine_photo", "computers", "computers_accessories",
                    "consoles_games", "electronics", "home_appliances", "small_appliances",
                    "small_appliances_home_oven_and_coffee", "tablets_printing_image"),
    "fashion": ("fashio_female_clothing", "fashion_bags_accessories", "fashion_childrens_clothes",
                "fashion_male_clothing", "fashion_shoes", "fashion_sport", "fashion_underwear_beach"),
    "food": ("drinks", "food", "food_drink", "la_cuisine"),
    "furniture": ("bed_bath_table", "furniture_bedroom", "furniture_decor",
                  "furniture_mattress_and_upholstery", "kitchen_dining_laundry_garden_furniture",
                  "office_furniture"),
    "health": ("health_beauty", "perfumery"),
    "homeware": ("home_appliances_2", "home_comfort", "home_comfort_2", "housewares"),
    "music": ("music", "musical_instruments"),
}


def label_to_group(groups: dict[str, tuple[str, ...]] = CATEGORY_GROUPS) -> dict[str, str]:
    return {label: group for group, labels in groups.items() for label in labels}


def category_group(label: Column | str, groups: dict[str, tuple[str, ...]] = CATEGORY_GROUPS,
                   default: str = OTHER) -> Column:
    """Group of an English category label as a native map lookup (no UDF)."""
    mapping = label_to_group(groups)
    lookup = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    col = F.col(label) if isinstance(label, str) else label
    return F.coalesce(F.try_element_at(lookup, col), F.lit(default))
