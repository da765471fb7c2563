SELECT doc_id, region, area_idx, page, seq, x0, x_mid, y0, text FROM placed_fragments
