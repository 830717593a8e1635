-- Country list with empty text as null and numeric codes as integers.
SELECT nullif(name, '') AS name, nullif(alpha_2, '') AS alpha_2, nullif(alpha_3, '') AS alpha_3,
       CAST(nullif(country_code, '') AS INTEGER) AS country_code, nullif(iso_3166_2, '') AS iso_3166_2,
       nullif(region, '') AS region, nullif(sub_region, '') AS sub_region,
       nullif(intermediate_region, '') AS intermediate_region,
       CAST(nullif(region_code, '') AS INTEGER) AS region_code,
       CAST(nullif(sub_region_code, '') AS INTEGER) AS sub_region_code,
       CAST(nullif(intermediate_region_code, '') AS INTEGER) AS intermediate_region_code
FROM country_codes
