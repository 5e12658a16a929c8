SELECT fsq_id, tile_id, px_row, px_col, value FROM integrated
