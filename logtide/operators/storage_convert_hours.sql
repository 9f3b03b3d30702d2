-- The object-storage search tier: one typed row per line.
{storage_search_rows}
