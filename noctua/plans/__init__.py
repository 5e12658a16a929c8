"""Named jobs over a folder of tables.

Each public function here takes (spark, folder, **parameters) and returns a
DataFrame; the folder holds places, place_categories, light_tiles,
light_pixels and study_areas as Parquet.
"""
