SELECT person_id_oa, len(interests)::INTEGER AS list_length, interests[2] AS second_item,
    if(len(interests) > 1, interests[:1] || ['Other'] || interests[3:], interests) AS replaced,
    if(interests IS NULL, NULL, list_append(interests, 'Other')) AS appended,
    if(interests IS NULL, NULL, interests[:2] || interests[4:]) AS popped,
    list_filter(interests, lambda item, place: place IS DISTINCT FROM list_position(interests, 'Finance')) AS removed,
    letters[1].name AS first_referee
FROM oa_applicant
