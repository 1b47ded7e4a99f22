-- needs: pair_slots
SELECT pair_id, slot, id, year, side, loaded_at FROM pair_slots
