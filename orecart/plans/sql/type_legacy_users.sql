-- Old users with their sign-up text parsed.
WITH parsed AS (
    SELECT *, trim(signup_date, ' ') AS stripped,
           regexp_full_match(stripped, '\d{4}-\d\d-\d\d([ T]\d\d:[0-5]\d:[0-5]\d(\.\d{1,6})?)?')
               AND stripped >= '0001' AND stripped[12:13] < '24' AS well_formed,
           if(well_formed, try_cast(stripped AS TIMESTAMP), NULL) AS moment
    FROM legacy_users
)
SELECT user_id, full_name, email, moment AS signup_date, lower(email) AS clean_email, moment::DATE AS signup_day,
       parsed.signup_date AS raw_signup,
       CASE WHEN coalesce(stripped, '') = '' THEN 'missing' WHEN moment IS NULL THEN 'malformed' ELSE 'ok' END
           AS parse_state
FROM parsed
