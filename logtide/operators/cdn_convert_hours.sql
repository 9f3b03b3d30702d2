-- The CDN search tier: one typed row per record line.
{cdn_search_rows}
