-- Each decoded VIN's price key and the address of its search.
SELECT *,
       'https://offers.example/results?make=' || lower(regexp_replace(make, '[^\pL\pN_]', '', 'g'))
           || '&model=' || lower(regexp_replace(model, '[^\pL\pN_]', '', 'g'))
           || '&zip=10706&localization=country&minyear=' || year || '&maxyear=' || year
           AS search_url
FROM vehicle_keys
