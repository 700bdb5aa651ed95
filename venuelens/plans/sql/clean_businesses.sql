-- The 75-column cleaned business table.
WITH src AS (SELECT *, replace(regexp_replace(replace(coalesce(attributes.BusinessParking, '0'), '''', '"'), 'True|False', '"\0"', 'g'), 'None', '"False"') AS j_BusinessParking, replace(regexp_replace(replace(coalesce(attributes.Ambience, '0'), '''', '"'), 'True|False', '"\0"', 'g'), 'None', '"False"') AS j_Ambience, replace(regexp_replace(replace(coalesce(attributes.GoodForMeal, '0'), '''', '"'), 'True|False', '"\0"', 'g'), 'None', '"False"') AS j_GoodForMeal FROM businesses),
valid AS (SELECT *, CASE WHEN json_valid(j_BusinessParking) THEN j_BusinessParking END AS v_BusinessParking, CASE WHEN json_valid(j_Ambience) THEN j_Ambience END AS v_Ambience, CASE WHEN json_valid(j_GoodForMeal) THEN j_GoodForMeal END AS v_GoodForMeal FROM src)
SELECT coalesce(trim(business_id, ' '), '0') AS business_id,
       coalesce(trim(city, ' '), '0') AS city,
       coalesce(trim(name, ' '), '0') AS name,
       coalesce(trim(postal_code, ' '), '0') AS postal_code,
       coalesce(trim(state, ' '), '0') AS state,
       coalesce(trim(address, ' '), '0') AS address,
       coalesce(categories, '0') AS categories,
       is_open,
       latitude,
       longitude,
       review_count,
       stars,
       coalesce(attributes.AcceptsInsurance, '0') AS AcceptsInsurance,
       coalesce(attributes.AgesAllowed, '0') AS AgesAllowed,
       coalesce(regexp_replace(attributes.Alcohol, 'u?''', '', 'g'), '0') AS Alcohol,
       coalesce(attributes.BYOB, '0') AS BYOB,
       coalesce(attributes.BYOBCorkage, '0') AS BYOBCorkage,
       coalesce(attributes.BestNights, '0') AS BestNights,
       coalesce(attributes.BikeParking, '0') AS BikeParking,
       coalesce(attributes.BusinessAcceptsBitcoin, '0') AS BusinessAcceptsBitcoin,
       coalesce(attributes.BusinessAcceptsCreditCards, '0') AS BusinessAcceptsCreditCards,
       coalesce(attributes.ByAppointmentOnly, '0') AS ByAppointmentOnly,
       coalesce(attributes.Caters, '0') AS Caters,
       coalesce(attributes.CoatCheck, '0') AS CoatCheck,
       coalesce(attributes.Corkage, '0') AS Corkage,
       coalesce(attributes.DietaryRestrictions, '0') AS DietaryRestrictions,
       coalesce(attributes.DogsAllowed, '0') AS DogsAllowed,
       coalesce(attributes.DriveThru, '0') AS DriveThru,
       coalesce(attributes.GoodForDancing, '0') AS GoodForDancing,
       coalesce(attributes.GoodForKids, '0') AS GoodForKids,
       coalesce(attributes.HairSpecializesIn, '0') AS HairSpecializesIn,
       coalesce(attributes.HappyHour, '0') AS HappyHour,
       coalesce(attributes.HasTV, '0') AS HasTV,
       coalesce(attributes.Music, '0') AS Music,
       coalesce(regexp_replace(attributes.NoiseLevel, 'u?''', '', 'g'), '0') AS NoiseLevel,
       coalesce(attributes.Open24Hours, '0') AS Open24Hours,
       coalesce(attributes.OutdoorSeating, '0') AS OutdoorSeating,
       coalesce(regexp_replace(attributes.RestaurantsAttire, 'u?''', '', 'g'), '0') AS RestaurantsAttire,
       coalesce(attributes.RestaurantsCounterService, '0') AS RestaurantsCounterService,
       coalesce(attributes.RestaurantsDelivery, '0') AS RestaurantsDelivery,
       coalesce(attributes.RestaurantsGoodForGroups, '0') AS RestaurantsGoodForGroups,
       coalesce(attributes.RestaurantsPriceRange2, '0') AS RestaurantsPriceRange2,
       coalesce(attributes.RestaurantsReservations, '0') AS RestaurantsReservations,
       coalesce(attributes.RestaurantsTableService, '0') AS RestaurantsTableService,
       coalesce(attributes.RestaurantsTakeOut, '0') AS RestaurantsTakeOut,
       coalesce(attributes.Smoking, '0') AS Smoking,
       coalesce(attributes.WheelchairAccessible, '0') AS WheelchairAccessible,
       coalesce(regexp_replace(attributes.WiFi, 'u?''', '', 'g'), '0') AS WiFi,
       coalesce(hours.Monday, '0') AS hours_Monday,
       coalesce(hours.Tuesday, '0') AS hours_Tuesday,
       coalesce(hours.Wednesday, '0') AS hours_Wednesday,
       coalesce(hours.Thursday, '0') AS hours_Thursday,
       coalesce(hours.Friday, '0') AS hours_Friday,
       coalesce(hours.Saturday, '0') AS hours_Saturday,
       coalesce(hours.Sunday, '0') AS hours_Sunday,
       CASE WHEN json_type(v_BusinessParking) = 'OBJECT' THEN json_extract_string(v_BusinessParking, '$.garage') END AS BusinessParking_garage,
       CASE WHEN json_type(v_BusinessParking) = 'OBJECT' THEN json_extract_string(v_BusinessParking, '$.street') END AS BusinessParking_street,
       CASE WHEN json_type(v_BusinessParking) = 'OBJECT' THEN json_extract_string(v_BusinessParking, '$.validated') END AS BusinessParking_validated,
       CASE WHEN json_type(v_BusinessParking) = 'OBJECT' THEN json_extract_string(v_BusinessParking, '$.lot') END AS BusinessParking_lot,
       CASE WHEN json_type(v_BusinessParking) = 'OBJECT' THEN json_extract_string(v_BusinessParking, '$.valet') END AS BusinessParking_valet,
       CASE WHEN json_type(v_Ambience) = 'OBJECT' THEN json_extract_string(v_Ambience, '$.romantic') END AS Ambience_romantic,
       CASE WHEN json_type(v_Ambience) = 'OBJECT' THEN json_extract_string(v_Ambience, '$.intimate') END AS Ambience_intimate,
       CASE WHEN json_type(v_Ambience) = 'OBJECT' THEN json_extract_string(v_Ambience, '$.touristy') END AS Ambience_touristy,
       CASE WHEN json_type(v_Ambience) = 'OBJECT' THEN json_extract_string(v_Ambience, '$.hipster') END AS Ambience_hipster,
       CASE WHEN json_type(v_Ambience) = 'OBJECT' THEN json_extract_string(v_Ambience, '$.divey') END AS Ambience_divey,
       CASE WHEN json_type(v_Ambience) = 'OBJECT' THEN json_extract_string(v_Ambience, '$.classy') END AS Ambience_classy,
       CASE WHEN json_type(v_Ambience) = 'OBJECT' THEN json_extract_string(v_Ambience, '$.trendy') END AS Ambience_trendy,
       CASE WHEN json_type(v_Ambience) = 'OBJECT' THEN json_extract_string(v_Ambience, '$.upscale') END AS Ambience_upscale,
       CASE WHEN json_type(v_Ambience) = 'OBJECT' THEN json_extract_string(v_Ambience, '$.casual') END AS Ambience_casual,
       CASE WHEN json_type(v_GoodForMeal) = 'OBJECT' THEN json_extract_string(v_GoodForMeal, '$.dessert') END AS GoodForMeal_dessert,
       CASE WHEN json_type(v_GoodForMeal) = 'OBJECT' THEN json_extract_string(v_GoodForMeal, '$.latenight') END AS GoodForMeal_latenight,
       CASE WHEN json_type(v_GoodForMeal) = 'OBJECT' THEN json_extract_string(v_GoodForMeal, '$.lunch') END AS GoodForMeal_lunch,
       CASE WHEN json_type(v_GoodForMeal) = 'OBJECT' THEN json_extract_string(v_GoodForMeal, '$.dinner') END AS GoodForMeal_dinner,
       CASE WHEN json_type(v_GoodForMeal) = 'OBJECT' THEN json_extract_string(v_GoodForMeal, '$.brunch') END AS GoodForMeal_brunch,
       CASE WHEN json_type(v_GoodForMeal) = 'OBJECT' THEN json_extract_string(v_GoodForMeal, '$.breakfast') END AS GoodForMeal_breakfast
FROM valid
