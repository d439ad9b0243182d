-- uses: named_documents, quote_entries
SELECT process_name, pair_key[:3] AS base, pair_key[4:] AS quote, day AS rate_date, number AS rate,
       last_modified AS updated_at, filename
FROM named_documents JOIN strict_json ON data = text JOIN quote_entries USING (text)
WHERE day IS NOT NULL AND success AND regexp_full_match(pair_key, '[A-Z]{6}') AND (is_null OR number IS NOT NULL)
