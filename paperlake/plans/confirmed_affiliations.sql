-- Profiles whose lower-cased, space-joined affiliations contain a listed institution.
SELECT author_id,
       coalesce(len(list_filter(['technion', 'weizmann', 'tel aviv university', 'hebrew university', 'bar-ilan', 'bar ilan', 'ben-gurion', 'ben gurion', 'university of haifa', 'reichman', 'idc herzliya', 'ariel university', 'open university of israel', 'israel institute of technology'], lambda n: contains(lower(array_to_string(affiliations, ' ')), n))) > 0, false) AS confirmed
FROM author_profiles
