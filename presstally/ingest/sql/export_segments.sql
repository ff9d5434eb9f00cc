SELECT
    loaded_at::DATE AS load_day,
    array_to_string(
        [
            regexp_replace(coalesce(value, ''), '[\t\r\n]', ' ', 'g')
            FOR value IN [
                gkgrecordid, pubdate, sourcecollectionidentifier::VARCHAR, sourcecommonname,
                documentidentifier, counts, v2counts, themes, v2themes, locations, v2locations,
                persons, v2persons, organizations, v2organizations, v2tone, dates, gcam,
                sharingimage, relatedimages, socialimageembeds, socialvideoembeds, quotations,
                allnames, amounts, translationinfo, extras
            ]
        ],
        chr(9)
    ) AS line_text
FROM articles
