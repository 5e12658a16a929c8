SELECT p.tile_id, p.px_row, p.px_col, p.value, s.west, s.north, s.dx, s.dy, s.width, s.height, s.crs
FROM pix p JOIN scenes s USING (tile_id)
